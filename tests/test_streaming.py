"""Each streaming job, once its input is consumed, equals the batch job over the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_bag, spark_rows
from shelfwatch.plans import capture as CAP
from shelfwatch.sources import tables as TB
from shelfwatch.streaming import capture as SC


def split_into_files(df, path, n=5):
    """Write ``df`` as ``n`` arrival files of consecutive stored rows."""
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    seq.repartitionByRange(n, "_seq").sortWithinPartitions("_seq").drop("_seq").write.parquet(path)
    return path


def assert_same(a, b):
    ok, why = same_bag(spark_rows(a)[1], spark_rows(b)[1])
    assert ok, why


def absences(rows, gap_days=7):
    """All absences from (retailer, product, day), found by looking at every product's days."""
    seen, last = {}, {}
    for retailer, product, day in rows:
        seen.setdefault((retailer, product), set()).add(day)
        last[retailer] = max(day, last.get(retailer, day))
    found = set()
    for (retailer, product), days in seen.items():
        days = sorted(days)
        for day, back in zip(days, [*days[1:], None]):
            away = ((back or last[retailer]) - day).days
            if away > gap_days:
                found.add((retailer, product, day, back, away))
    return found


@pytest.mark.parametrize("delivery", ["stored", "reversed"])
def test_stream_capture_refresh_and_summary(spark, sf0001, tmp_path, delivery):
    pages = TB.read_page_captures(spark, sf0001)
    retailers = TB.read_retailers(spark, sf0001)
    order = pages if delivery == "stored" else pages.orderBy(F.desc("page_id"))
    src = split_into_files(order, str(tmp_path / "arrivals"), n=4)
    state = SC.run_capture_stream(spark, SC.page_stream(spark, src), retailers, str(tmp_path / "state"), str(tmp_path / "history"))
    batch = CAP.scrape_observations(pages, retailers)
    assert_same(SC.captured_rows(spark, state), batch.where("status = 'OK'"))
    stored = TB.read_history(spark, str(tmp_path / "history")).drop("obs_date", "ingested_at")
    assert_same(stored, batch.where("status = 'OK'").drop("query_index"))
    assert not list((tmp_path / "history").glob("obs_date=*/run_id=*"))  # folders must not grow with the runs
    assert_same(SC.current_run_summary(spark, state), CAP.run_summary_of(pages, batch))
