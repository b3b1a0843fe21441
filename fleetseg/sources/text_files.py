"""Read a folder of delivered CSV text files back as one row per physical line.

Each file is read by Spark's text source, split into many tasks when large.
A line's number within its file is the number of lines in the file's earlier
splits plus its position inside its own split.  Positions come from
``monotonically_increasing_id``, which grows with the reading order inside a
task, and every split is read whole by one task.  The per-split line counts
form a small table (one row per split) from which the offsets are summed, so
no file has to pass through one task whole, however large it is.  Empty
lines are kept as empty strings, nothing is trimmed, text is UTF-8 and only
``\\n`` ends a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str, with_id: bool = False) -> DataFrame:
    """``source_file`` (file name), ``line_no`` (1-based) and ``line`` of every text file below ``folder``.

    ``with_id`` adds ``line_id``, the line's number behind a hash of its file's
    path.  It stays the same however the files are split and whatever other files
    arrive, so jobs over delivered lines can use it.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
           .select(F.col("value").alias("line"),
                   F.input_file_name().alias("_path"),
                   F.input_file_block_start().alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    name = F.url_decode(F.regexp_replace(F.regexp_extract("_path", r"([^/]*)$", 1), r"\+", "%2B"))
    file_id = F.concat(F.lower(F.hex(F.xxhash64("_path"))), F.lit("-"))
    offsets = splits.select("_path", "_block", name.alias("source_file"), file_id.alias("_file"),
                            (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # Building the hash table from the few splits leaves the lines unsorted.
    numbered = raw.join(offsets.hint("shuffle_hash"), ["_path", "_block"])
    line_no = (F.col("_seq") + F.col("_offset")).cast("int")
    line_id = F.concat("_file", line_no.cast("string")).alias("line_id")
    return numbered.select(*([line_id] if with_id else []), "source_file", line_no.alias("line_no"), "line")
