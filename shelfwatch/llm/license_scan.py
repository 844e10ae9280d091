"""Find the licence of each file by its notices, or else by the nearest licence file above it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import cut_lineage

CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
FREE_SOFTWARE = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free
Software Foundation, either version {} of the License, or (at your option) any later version."""

# Notices, standard headers, and the titles or telling paragraphs of the licences themselves.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
                   License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""],
    "MIT": ["Released under the MIT License", "The MIT License (MIT)",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
            files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
            furnished to do so, subject to the following conditions:"""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
            that the above copyright notice and this permission notice appear in all copies."""],
    "BSD-2-Clause": [CONDITIONS, CONDITIONS.split(":")[0]],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", NO_ENDORSEMENT],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991", FREE_SOFTWARE.format("GNU General Public License", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007",
                FREE_SOFTWARE.format("GNU General Public License", "3")],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007", FREE_SOFTWARE.format("GNU Affero General Public License", "3")],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999", FREE_SOFTWARE.format("GNU Lesser General Public License", "2.1")],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License Version 3, 29 June 2007", FREE_SOFTWARE.format("GNU Lesser General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "Proprietary": ["All rights reserved"],
}
SHARED_WORDING = ["Proprietary", "BSD-2-Clause"]
"""Licences whose wording is part of others too; each counts only in files where no later or other licence is found."""
NOTICE = r"(?i)licen[cs]|rights reserved|public domain|\bCC[ -]BY|permission|redistribution|endorse"
SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+() -]*[\w.+)])"
COMMENT = r"(?m)^[ \t]*(?:/{2,}|/?\*+/?|#+|--+|;+|%+|<!--)?[ \t]*|[ \t\r]*(?:\*+/|-->)?[ \t\r]*$"
"""Comment marks and spaces at either end of a line."""
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _terms(text: str):
    return F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}.]*[\p{L}\p{N}]"), F.lit(0))).alias("term")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES, min_cosine: float = 0.7) -> DataFrame:
    """Return (path, license, cosine, found_in) for every row of ``files``.

    Every line, paragraph and numbered item that may be a notice is compared with the templates
    by the cosine of their TF-IDF vectors; comment marks don't count, so headers of source
    files are paragraphs like those of licence files. The best one of a file decides, ties
    by the name of the licence. A licence identifier in SPDX form decides before all
    others and is returned as written. A file without a notice takes the licence of the nearest folder above
    it, its own included, that holds a licence file; ``found_in`` names the source,
    the file itself or that folder. Files without either have nulls. Null and empty
    texts have no notices; a null path gets no licence; rows with equal paths get
    equal results, from all their texts.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    plain = rows.where(F.rlike("text", F.lit(NOTICE))).select("path", F.regexp_replace("text", COMMENT, "").alias("text"))
    units = F.array_union(F.split("text", "\n"), F.split("text", r"\n{2,}|\n(?=\d{1,2}[.)] )"))
    found = plain.select("path", F.explode(F.filter(units, lambda unit: F.rlike(unit, F.lit(NOTICE)))).alias("text"))
    # From here on a hash stands for a notice, as a paragraph may be as long as its text.
    notices = cut_lineage(found.select("path", F.xxhash64("text").alias("line"), "text"), "notices")
    known = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "license string, text string")
    known = known.withColumn("line", F.xxhash64("text"))
    # Term frequencies in documents weigh each distinct line once, so that hot notices do not make all terms common.
    every = cut_lineage(notices.select("line", "text").union(known.select("line", "text")).dropDuplicates(["line"]), "distinct-notices")
    terms = every.select("line", _terms("text")).groupBy("line", "term").agg(F.count("*").alias("tf"))
    n_lines = every.count()
    idf = terms.groupBy("term").agg((F.log((F.lit(n_lines) + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    weights = cut_lineage(terms.join(idf, "term").select("line", "term", (F.col("tf") * F.col("idf")).alias("w")), "terms")
    norms = weights.groupBy("line").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    target = (known.drop("text").withColumnRenamed("line", "template").join(weights.withColumnRenamed("line", "template"), "template")
              .join(norms.withColumnRenamed("line", "template"), "template").select("license", "template", "term", (F.col("w") / F.col("norm")).alias("v")))
    cosines = (weights.join(F.broadcast(target), "term").groupBy("line", "license", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
               .join(norms, "line").select("line", "license", F.round(F.col("dot") / F.col("norm"), 9).alias("cosine"))
               .where(F.col("cosine") >= min_cosine))
    named = (notices.withColumn("license", F.nullif(F.regexp_extract("text", SPDX, 1), F.lit(""))).where("license is not null")
             .select("path", F.lit(len(SHARED_WORDING) + 1).alias("rank"), F.lit(1.0).alias("cosine"), "license"))
    rank = F.lit(len(SHARED_WORDING))
    for place, name in enumerate(SHARED_WORDING):
        rank = F.when(F.col("license") == name, place).otherwise(rank)
    alike = notices.join(cosines, "line").select("path", rank.alias("rank"), "cosine", "license")
    own = cut_lineage(named.union(alike).groupBy("path").agg(F.max(F.struct("rank", "cosine", "license")).alias("best")), "own-licenses")

    def folder(path):
        return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)

    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folders = own.where(F.rlike(name, F.lit(LICENSE_FILE))).groupBy(folder("path").alias("folder")).agg(F.max("best").alias("best"))
    without = rows.select("path").where("path is not null").distinct().join(own, "path", "left_anti")
    own_folder = without.select("path", folder("path").alias("own"))
    # Each distinct folder looks for the nearest one above, not each file.
    steps = F.split("own", "/")
    above = (own_folder.select("own").distinct()
             .select("own", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
             .select("own", "depth", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/").alias("folder")))
    inherited = above.join(folders, "folder").groupBy("own").agg(F.max(F.struct("depth", "folder", "best")).alias("near"))
    result = (own.select("path", "best", F.col("path").alias("found_in"))
              .union(own_folder.join(inherited, "own").select("path", "near.best", "near.folder")))
    return rows.select("path").join(result, "path", "left").select(
        F.col("path").alias(path_col), "best.license", "best.cosine", "found_in")
