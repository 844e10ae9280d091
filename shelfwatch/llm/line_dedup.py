"""Remove the lines that a site repeats on many of its pages, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import cut_lineage


def drop_site_boilerplate(pages: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                          max_share: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Return ``pages`` without boilerplate lines, and with their number as ``dropped_lines``.

    A line is boilerplate on its site if at least ``min_pages`` pages and more
    than ``max_share`` of the site's pages have it. Spaces around a line don't
    count, blank lines are never dropped, and copies of a page count once. So do
    near copies, or an article that was copied often would lose its text. What tells
    them from other pages is the lines that they don't share: in a near copy each of them is an edit,
    as most pages with the same lines before and after it have one common line
    there. A page with a line of its own anywhere else counts in full,
    however much menu or footer surrounds it. Near copies are represented
    by the rarest line that they share. A page that
    consists of boilerplate alone stays as it is: whether to keep it is a
    question for whole documents. Pages without a site form a site of their own.
    Null and empty texts come back unchanged; repeated rows get equal results. A
    column ``dropped_lines`` of the input is replaced.

    Lines are compared by 64-bit hashes of site and line.
    """
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"))
    text, site = F.col(f"row.`{text_col}`"), F.coalesce(F.col(f"row.`{site_col}`").cast("string"), F.lit(""))
    keyed = rows.select("row", F.xxhash64(site).alias("site"), F.xxhash64(text).alias("content"),
                        F.xxhash64(F.col(f"row.`{id_col}`")).alias("page"), F.split(text, "\n").alias("lines"))

    def trimmed(line: Column) -> Column:
        return F.btrim(line, F.lit(" \t\r"))

    def line_key(line: Column) -> Column:
        return F.xxhash64("site", trimmed(line))

    numbered = F.transform("lines", lambda line, at: F.struct(at.alias("at"), F.when(trimmed(line) != "", line_key(line)).alias("line")))
    items = keyed.select("page", "site", "content", F.filter(numbered, lambda x: x["line"].isNotNull()).alias("items"))
    beside = F.transform("items", lambda x, k: F.struct(
        x["at"].alias("at"), x["line"].alias("line"), F.coalesce(F.get("items", k - 1)["line"], F.lit(0)).alias("before"),
        F.coalesce(F.get("items", k + 1)["line"], F.lit(0)).alias("after")))
    places = cut_lineage(items.select("page", "site", "content", F.explode(beside).alias("place")).select("page", "site", "content", "place.*"), "line-places")

    once = places.select("site", "content", "at", "before", "line", "after").distinct()
    having = once.select("content", "line").distinct().groupBy("line").agg(F.count("*").alias("having"))
    shared = cut_lineage(having.where(F.col("having") >= min_pages), "shared-lines")
    # A place is settled if most pages have the same line there.
    spot = [F.xxhash64("site", "before", "after").alias("spot")]
    fills = once.groupBy(*spot, "line").agg(F.count("*").alias("n")).groupBy("spot").agg(F.max("n").alias("most"), F.sum("n").alias("all"))
    settled = fills.where((F.col("most") >= min_pages) & (F.col("most") * 2 > F.col("all"))).select("spot")
    own = once.join(shared, "line", "left_anti").select("site", "content", *spot)
    full = own.join(settled, "spot", "left_anti").select("site", "content").distinct().withColumn("full", F.lit(True))
    counted = (once.select("site", "content", "line").distinct().join(shared, "line").join(full, ["site", "content"], "left"))
    near = counted.where("full is null").groupBy("site", "content").agg(F.min(F.struct("having", "line")).alias("rarest"))
    counted = cut_lineage(counted.join(near, ["site", "content"], "left").select(
        "site", "content", "line", F.coalesce("rarest.line", "content").alias("as")), "counted-lines")
    fewer = counted.groupBy("site").agg((F.count_distinct("content") - F.count_distinct("as")).alias("fewer"))
    totals = (keyed.where("lines is not null").select("site", "content").distinct().groupBy("site").agg(F.count("*").alias("total"))
              .join(fewer, "site").select("site", (F.col("total") - F.col("fewer")).alias("total")))
    boilerplate = cut_lineage(counted.groupBy("site", "line").agg(F.count_distinct("as").alias("having"))
                              .where(F.col("having") >= min_pages).join(totals, "site")
                              .where(F.col("having") > F.col("total") * max_share).select("line"), "boilerplate")

    found = (places.select("page", "content", "at", "line").join(boilerplate, "line")
             .groupBy("page", "content").agg(F.array_sort(F.collect_set("at")).alias("drop")))
    # The lines between two dropped ones are copied as a whole, so long pages take linear time.
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "drop"), F.concat("drop", F.array(F.size("lines"))),
                                lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    left = F.array_join(kept, "\n")
    joined = keyed.join(found, ["page", "content"], "left").select(
        "row", "drop", F.when(F.col("drop").isNotNull(), left).alias("left"))
    use = F.coalesce(F.btrim("left", F.lit(" \t\r\n")) != "", F.lit(False))
    columns = [F.when(use, F.col("left")).otherwise(text).alias(c) if c == text_col else F.col(f"row.`{c}`")
               for c in pages.columns if c.lower() != "dropped_lines"]
    return joined.select(*columns, F.when(use, F.size("drop")).otherwise(0).cast("long").alias("dropped_lines"))
