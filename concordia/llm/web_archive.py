"""Archive web pages, each distinct payload once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.llm.warc import read_archives, write_archives
from concordia.session import scratch_path


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """One record per page.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    smallest ``page_id`` is a response and the others revisit it.  NULL html
    is an empty payload.  Repeated rows of the first page all stay responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    firsts = rows.filter(F.octet_length("payload") >= least).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(firsts.filter("n > 1"), "sha1", "left")
    again = F.col("n").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    return rows.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        F.col("url").alias("uri"), F.lit(date).alias("date"), F.lit(None).cast("string").alias("payload_digest"),
        F.when(again, name("first")).alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload",
    )


def page_of(name: str) -> Column:
    """The page id in a record's name."""
    return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")


def archive(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, and read their records without the payloads."""
    folder = scratch_path(pages.sparkSession, "archive")
    write_archives(page_records(pages), folder)
    return read_archives(pages.sparkSession, folder, payload=False)
