"""Records of delivered files that may span lines.

A quoted part may contain line breaks.  A line that ends inside quotes is joined
with the following lines up to the first that ends outside; if the joined text has
its feed's number of fields it is one record, else the first line alone is
malformed and reading goes on at the next line.

Only lines with an odd number of quotes can open or close such a record, and a
record's fields can be counted from each line's separators outside quotes.  So the
files are never read in sequence: running sums over (file, line number) find the
records, and only their own lines are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.casts import to_long
from spindle.operators.relational import over_earlier
from spindle.schemas import FEED_COLUMNS, ID_COLUMNS
from spindle.session import new_run_dir, stored
from spindle.sources.delimited import expected_count, split_line

LINE = ["file_name", "line_no", "feed", "line", "loaded_at"]


def _separators(text: Column, quoted: bool) -> Column:
    """Separators outside quotes in a line that starts outside or inside quotes."""
    if quoted:
        text = F.regexp_replace(text, r'\A[^"]*+("|\z)', "")
    outside = F.regexp_replace(text, r'"[^"]*+("|\z)', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(";"), F.lit("")))


def spanning_records(lines: DataFrame, piece: int = 1_000_000) -> DataFrame:
    """First and last line number of every record that spans lines.

    Each line with an odd number of quotes is tried as a record's first line,
    with the next such line as its last.  A line whose attempt fails leaves the
    next one to start anew, so whether a line starts a record depends on how many
    attempts before it succeeded since the last failure: an even number means yes.
    """
    text = F.col("line")
    body = lines.where("line_no > 1").select(
        "file_name", "line_no", "feed", ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"),
        _separators(text, False).alias("outside"), _separators(text, True).alias("inside"))
    summed = over_earlier(body, "file_name", "line_no", {"before": ("sum", F.col("inside"))}, piece=piece)
    odd = summed.where("odd").withColumn("through", F.col("before") + F.col("inside"))
    ends = F.struct(F.col("line_no").alias("last"), "through")
    tried = over_earlier(odd, "file_name", "line_no", {"end": ("min", ends)}, descending=True, piece=piece)
    fields = 1 + F.col("outside") + F.col("end.through") - F.col("through")
    fits = F.coalesce(fields == expected_count(F.col("feed")), F.lit(False))
    tried = tried.select("file_name", "line_no", "end.last", fits.alias("fits"))
    numbered = over_earlier(tried, "file_name", "line_no", {"nth": ("sum", F.lit(1))}, piece=piece)
    failed = F.when(~F.col("fits"), F.col("nth"))
    since = over_earlier(numbered, "file_name", "line_no", {"failure": ("max", failed)}, piece=piece)
    starts = (F.col("nth") - F.coalesce("failure", F.lit(-1)) - 1) % 2 == 0
    return since.where(F.col("fits") & starts).select("file_name", F.col("line_no").alias("first"), "last")


def whole_records(lines: DataFrame, piece: int = 1_000_000) -> DataFrame:
    """Delivered lines (see ``LINE``; line 1 is a header) as one row per record or
    malformed line: file, number of the first line, feed, text and load time."""
    spans = spanning_records(lines, piece)
    members = stored(spans.select("file_name", "first", F.explode(F.sequence("first", "last")).alias("line_no")), "spanning-lines")
    marked = lines.where("line_no > 1").select(*LINE).join(members, ["file_name", "line_no"], "left")
    alone = marked.where("first is null").select(*LINE)
    own = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = marked.where("first is not null").groupBy("file_name", "first").agg(
        F.min("feed").alias("feed"), own.alias("own"), F.min("loaded_at").alias("loaded_at"))
    joined = joined.select("file_name", F.col("first").alias("line_no"), "feed", F.array_join("own.line", "\n").alias("line"), "loaded_at")
    return alone.unionByName(joined)


def parse_records(lines: DataFrame, piece: int = 1_000_000) -> DataFrame:
    """``whole_records`` with ``ok`` and, where true, the record's ``fields``."""
    well_formed, fields = split_line(F.col("line"))
    ok = F.coalesce(well_formed & (F.size(fields) == expected_count(F.col("feed"))), F.lit(False))
    return whole_records(lines, piece).select("*", ok.alias("ok"), F.when(ok, fields).alias("fields"))


def bind_records(parsed: DataFrame, feed: str) -> DataFrame:
    """The records of one feed as a raw table: its declared columns by position,
    ids as numbers (null if they don't convert) and all else as text, with the
    file and its load time."""
    rows = parsed.where((F.col("feed") == feed) & F.col("ok"))
    values = [(F.col("fields")[i], name) for i, name in enumerate(FEED_COLUMNS[feed])]
    return rows.select(*((to_long(v) if name in ID_COLUMNS else v).alias(name) for v, name in values),
                       F.col("file_name").alias("src_file"), "loaded_at")


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Lines of all delivered files under ``path``, numbered from 1 in each file.

    Large files are read in blocks by many tasks.  A line's number is its place
    in its block plus the lines of the file's earlier blocks, so no file is sorted.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    lines = stored(files.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.lit(feed).alias("feed"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("loaded_at")), f"lines/{feed}")
    blocks = lines.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(blocks, ["file_name", "block"]).withColumn(
        "line_no", F.col("before") + F.col("row") - F.col("first") + 1).select(*LINE)


def read_delimited(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read delimited feed files (one header line each) as the feed's raw table.
    Malformed lines are written, with their file and number, to a new folder of
    rejected lines under the output folder."""
    parsed = stored(parse_records(read_lines(spark, path, feed)), f"records/{feed}")
    malformed(parsed).write.parquet(new_run_dir(spark, f"rejected_lines/{feed}"))
    return bind_records(parsed, feed)


def malformed(parsed: DataFrame) -> DataFrame:
    """Lines that belong to no record, with their file and line number."""
    return parsed.where("not ok").select("file_name", "line_no", "feed", "line")
