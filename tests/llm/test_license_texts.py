"""Licence texts, source headers and identifiers. Copyright holders and files are made up."""

from __future__ import annotations

from shelfwatch.llm.license_scan import scan_licenses

BSD = """Copyright (c) 2020, Acme Works
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
THIRD = """
3. Neither the name of Acme Works nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
MIT = """Copyright (c) 2021 Acme Works

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
"""
HEADER = """/*
 * Frobnicate widgets.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_licence_texts_headers_and_identifiers(spark):
    files = {
        "a/LICENSE": (BSD.format(THIRD), "BSD-3-Clause", "a/LICENSE"), "a/x/y.c": ("int x;", "BSD-3-Clause", "a"), "b/LICENSE": (BSD.format(""), "BSD-2-Clause", "b/LICENSE"),
        "k/LICENSE": (BSD.format(THIRD).replace("\n\n", "\n"), "BSD-3-Clause", "k/LICENSE"),
        "c/COPYING": (MIT, "MIT", "c/COPYING"), "c/z.c": ("", "MIT", "c"), "d/COPYING": (GPL, "GPL-3.0", "d/COPYING"), "d/e/f": (None, "GPL-3.0", "d"),
        "g/three.c": (HEADER.format(3), "GPL-3.0", "g/three.c"), "g/two.c": (HEADER.format(2), "GPL-2.0", "g/two.c"),
        "c/own.py": ("# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport os\n", "Apache-2.0 OR MIT", "c/own.py"),
        "h/closed.txt": ("Copyright Acme.\nAll rights reserved.", "Proprietary", "h/closed.txt"), "h/other.txt": ("A driving licence is needed. Ask for permission.", None, None),
    }
    rows = [(path, text, "x", 1.0) for path, (text, *_) in files.items()] + [(None, MIT, "x", 1.0)]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string, license string, cosine double")).collect()
    assert {r.path: (r.license, r.found_in) for r in found if r.path} == {path: tuple(want) for path, (_, *want) in files.items()}
    assert len(found) == len(rows)
