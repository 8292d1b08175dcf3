"""Line de-duplication: a segment-partition edit join, in DataFrame operations alone.

A line within ``edits`` changes of another contains one of the other's ``edits + 1`` segments
unchanged (there are more segments than changes), at nearly the same place. So every different
line is indexed by its segments, under its length, and probes the index with its own substrings
at the places where a segment of a line of a given length can be. Lines that share a key are
compared by a banded bit-parallel edit distance on what lies between their common beginning and
end.

Keys are 64-bit hashes; texts join in only for lines whose key is shared. They are compared inside
a semi-join, which asks only whether an earlier line is near, so a key shared by many lines makes
no list of pairs, and Spark can split it over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir, work_dir

EDITS = 2
MIN_LENGTH = 20


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _common_start(a: Column, b: Column) -> Column:
    """Length of the common beginning of two strings, found by halving steps."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(21))))
    part = lambda x, n, s: F.substring(x, n + 1, s)
    longest = F.least(F.length(a), F.length(b))
    return F.aggregate(steps, F.lit(0), lambda n, s: F.when((n + s <= longest) & (part(a, n, s) == part(b, n, s)), n + s).otherwise(n))


def edit_distance(a: Column, b: Column, most: int = EDITS) -> Column:
    """The edit distance of two strings if it is ``most`` or less, otherwise null.

    Only the diagonals up to ``most`` places off the main one can lie on a cheap enough path. A
    whole number for each distance has a bit for every diagonal that can be reached at that cost,
    and every character of ``b`` moves all diagonals on at once.
    """
    band, after = (1 << (2 * most + 1)) - 1, F.lit(None).cast("int")

    def rest(texts: Column) -> Column:  # without the common beginning, back to front
        return _let(
            _common_start(texts["a"], texts["b"]),
            lambda n: F.struct(*(F.reverse(F.substring(texts[x], n + 1, F.length(texts[x]))).alias(x) for x in "ab")),
        )

    def distance(texts: Column) -> Column:
        m, n = F.length(texts["a"]), F.length(texts["b"])
        characters = F.struct(F.split(texts["a"], "").alias("a"), F.split(texts["b"], "").alias("b"), m.alias("m"), n.alias("n"))
        return F.when(F.abs(m - n) > most, after).when((m == 0) | (n == 0), m + n).otherwise(_let(characters, run))

    def run(pair: Column) -> Column:
        start = F.struct(*(F.lit(((1 << (d + 1)) - 1) << most).alias(f"r{d}") for d in range(most + 1)))
        steps = F.sequence(F.lit(0), pair["n"] - 1)
        end = F.aggregate(steps, start, lambda state, j: F.when(state[f"r{most}"] == 0, state).otherwise(_let(same(pair, j), lambda s: move(state, s))))
        main = F.lit(1) * F.pow(F.lit(2.0), pair["m"] - pair["n"] + most).cast("int")
        reached = lambda state: F.coalesce(*(F.when(state[f"r{d}"].bitwiseAND(main) != 0, d) for d in range(most + 1)))
        return _let(end, reached)

    def same(pair: Column, j: Column) -> Column:  # diagonals on which the next characters are equal
        bits = F.lit(0)
        for k in range(2 * most + 1):
            i = j + (k - most)
            bits = bits + F.when((i >= 0) & (F.get(pair["a"], i) == F.get(pair["b"], j)), 1 << k).otherwise(0)
        return bits

    def move(state: Column, equal: Column) -> Column:
        rows = [state["r0"].bitwiseAND(equal)]
        for d in range(1, most + 1):
            less = state[f"r{d - 1}"]
            changed = less.bitwiseOR(F.shiftright(less, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
            rows.append(state[f"r{d}"].bitwiseAND(equal).bitwiseOR(changed).bitwiseAND(F.lit(band)))
        return F.struct(*(r.alias(f"r{d}") for d, r in enumerate(rows)))

    return _let(_let(_let(F.struct(a.alias("a"), b.alias("b")), rest), rest), distance)


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Begin (from 0) and length of segment ``i`` of a line: even parts, the last ones longer by one."""
    short, longer = F.floor(length / parts).cast("int"), (length % parts).cast("int")
    return short * i + F.greatest(i - parts + longer, F.lit(0)), short + (i - parts + longer >= 0).cast("int")


def _keys(line: Column, edits: int) -> Column:
    """Index keys of a line's segments, and the keys with which it probes for others."""
    size, keys = F.length(line), []
    key = lambda length, i, begin, n, probe: F.struct(
        F.xxhash64(length, F.lit(i), F.substring(line, begin + 1, n)).alias("key"), F.lit(probe).alias("probe")
    )
    for i in range(edits + 1):
        begin, n = _segment(size, i, edits + 1)
        keys.append(key(size, i, begin, n, False))
        for shorter in range(edits + 1):
            begin, n = _segment(size - shorter, i, edits + 1)
            # At most i changes lie before the segment and edits - i after it.
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            keys += [key(size - shorter, i, begin + shift, n, True) for shift in range(low, high + 1)]
    return F.array(*keys)


def lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line`` of every line with visible characters, without outer blanks."""
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return rows.withColumn("line", F.regexp_replace("line", r"^\s+|\s+$", "")).where("line != ''")


def first_lines(docs: DataFrame, edits: int = EDITS, min_length: int = MIN_LENGTH) -> DataFrame:
    """The lines of ``docs`` (``doc_id``, ``text``) that repeat no earlier one: ``doc_id``, ``line_no``.

    Lines are in the order of ``doc_id``, then ``line_no`` (from 0). A line repeats an earlier
    one if both are equal, outer blanks aside, or if both have ``min_length`` characters or more
    and are at most ``edits`` insertions, deletions or replacements apart. Blank lines and null
    texts have no lines here.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = work_dir(spark, "lines")
    texts = lines(docs).groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    texts.withColumn("id", F.xxhash64("first")).write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)
    keys = texts.where(F.length("line") >= min_length).select("id", F.explode(_keys(F.col("line"), edits)).alias("k"))
    keys = keys.select("id", "k.key", "k.probe").repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("probe").alias("probe"))
    shared = shared.where("low != high and not probe").select("key")
    met = keys.join(shared, "key").distinct().checkpoint().join(texts, "id")
    one, other = met.alias("one"), met.select(*(F.col(c).alias(f"_{c}") for c in met.columns))
    near = one.join(
        other,
        (F.col("key") == F.col("_key"))
        & (F.col("probe") != F.col("_probe"))
        & (F.col("_first") < F.col("first"))
        & (F.abs(F.length("line") - F.length("_line")) <= edits)
        & edit_distance(F.col("line"), F.col("_line"), edits).isNotNull(),
        "left_semi",
    )
    later = near.select("first").distinct()
    return texts.select("first").join(later, "first", "left_anti").select("first.doc_id", "first.line_no")


def repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_lines`` (not blank) and ``first_lines``, the sorted
    numbers of those that repeat no earlier line of the table."""
    first = first_lines(docs, **options).groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("first_lines"))
    visible = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S"))
    counted = docs.select("doc_id", F.coalesce(F.size(visible), F.lit(0)).alias("n_lines"))
    return counted.join(first, "doc_id", "left").withColumn("first_lines", F.coalesce("first_lines", F.array().cast("array<int>")))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every line that repeats an earlier one taken out of its ``text``; blank lines stay.

    Rows that occur several times are one document, so each of them keeps the same lines."""
    first = first_lines(docs, **options).withColumn("_first", F.lit(True))
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).join(first, ["doc_id", "line_no"], "left")
    rows = rows.where(F.col("_first") | ~F.col("line").rlike(r"\S"))
    texts = rows.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("_lines"))
    joined = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    text = F.when(F.col("text").isNotNull(), F.coalesce(joined, F.lit("")))
    return docs.join(texts, "doc_id", "left").withColumn("text", text).select(*docs.columns)
