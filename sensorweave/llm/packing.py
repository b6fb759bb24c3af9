"""Length buckets with the least padding, and token-budget batches inside them.

Sequences of a batch are padded to the length of their bucket. The bucket
lengths come from dynamic programming over the histogram of all lengths.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import number_rows, read_corpus
from sensorweave.session import materialize

#: A token estimate: runs of up to eight letters or digits, and every other visible character.
PIECE = r"[\p{L}\p{M}\p{N}]{1,8}|[^\p{L}\p{M}\p{N}\s]"


def piece_count(text: str) -> Column:
    """Estimated number of tokens of a text column; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(PIECE)), F.lit(0))


def bucket_lengths(lengths: Sequence[int], rows: Sequence[int], buckets: int) -> list[int]:
    """Bucket lengths that minimise all padding, for ``rows`` sequences of each of the ascending ``lengths``.

    A bucket covers neighbouring lengths and pads their rows to the longest. With the
    lengths before i in earlier buckets, padding up to length x costs a line in x: it
    rises by one for each row from i on. So each further bucket takes, for ever larger x,
    the lowest of a set of lines, and only the lower hull of these lines is kept. The
    time grows with the number of distinct lengths, and whole numbers keep it exact.
    """
    n = len(lengths)
    count = [0, *accumulate(rows)]
    summed = [0, *accumulate(x * r for x, r in zip(lengths, rows))]
    # Padding of the first j lengths in one bucket, then in one more each time.
    best = [0] + [lengths[j] * count[j + 1] - summed[j + 1] for j in range(n)]
    cuts = [[0] * (n + 1)]
    for used in range(1, min(buckets, n)):
        fewest, cut, hull = best[:], [0] * (n + 1), deque()
        for j in range(used + 1, n + 1):
            # The line of a last bucket that starts after the first j - 1 lengths: height at x = 0, and fall per x.
            height, fall = best[j - 1] + summed[j - 1], count[j - 1]
            while len(hull) > 1:
                (h1, f1, _), (h2, f2, _) = hull[-2], hull[-1]
                if (height - h1) * (f2 - f1) > (h2 - h1) * (fall - f1):
                    break
                hull.pop()
            hull.append((height, fall, j - 1))
            x = lengths[j - 1]
            while len(hull) > 1 and hull[1][0] - hull[1][1] * x <= hull[0][0] - hull[0][1] * x:
                hull.popleft()
            height, fall, cut[j] = hull[0]
            fewest[j] = height - fall * x + x * count[j] - summed[j]
        best, cuts = fewest, [*cuts, cut]
    chosen, j = [], n
    for cut in reversed(cuts):
        if j:
            chosen.append(lengths[j - 1])
            j = cut[j]
    return chosen[::-1]


def pack_by_length(df: DataFrame, row_id: str, length: Column, buckets: int = 16, token_budget: int = 65536) -> DataFrame:
    """Give every row its length bucket, batch and place: all rows appear exactly once.

    A batch holds as many rows as fit ``token_budget`` at the bucket's length; a row
    longer than the budget is a batch of its own. The driver sees one row per distinct
    length; n of them need at least n * n / 2 tokens in the table, so they stay few.
    Null lengths count as 0. An empty table gives an empty result.
    """
    size = F.coalesce(length, F.lit(0)).cast("long")
    # Stored once: the histogram, the sort and the numbering all need the lengths, not the texts.
    rows = materialize(df.select(F.col(row_id).alias("row_id"), size.alias("length")))
    bins = rows.groupBy("length").count().orderBy("length").collect()
    lengths = bucket_lengths([b["length"] for b in bins], [b["count"] for b in bins], buckets)
    table = F.array(*[F.lit(x) for x in lengths]).cast("array<bigint>")
    # The first bucket that is long enough.
    bucket = F.size(F.filter(table, lambda x: x < F.col("length")))
    rows = rows.withColumn("bucket", bucket).withColumn(
        "bucket_length", F.coalesce(F.try_element_at(table, F.col("bucket") + 1), F.col("length"))
    )
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    return number_rows(rows, ["bucket"], ["row_id", "length"], "position").select(
        F.col("row_id").alias(row_id),
        "length",
        "bucket",
        "bucket_length",
        F.floor(F.col("position") / per_batch).alias("batch"),
        (F.col("position") % per_batch).alias("place"),
        (F.col("bucket_length") - F.col("length")).alias("padding"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into padded batches of at most 65,536 estimated tokens."""
    return pack_by_length(read_corpus(spark, folder, "documents"), "doc_id", piece_count("text"))
