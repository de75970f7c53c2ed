"""Repeated runs of lines across a corpus, found by prefix doubling, and their removal but for the first copy.

Every line that isn't blank has a number that equal lines share. Doubling names runs of 1, 2, 4, ... lines: the name of
a run comes from the names of its halves. Runs with one name are an interval of the suffix array whose suffixes have
so many lines in common; runs that occur once are dropped before the next doubling. A repeated run of any length is
covered by two of these, and copies that lie at the same distance from their first occurrence join into maximal runs.
Parts of a run can occur first in different documents. So the shortest runs with enough words are also named as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.storage import stored

#: Shorter runs, such as a licence line, may repeat.
RUN_WORDS = 20

_DOC = ["doc_id", "version"]


def _version():
    """Tells apart rows with one id and different texts."""
    return F.xxhash64("text").alias("version")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a letter or digit, numbered without the others; ``line`` is the number among all."""
    rows = docs.where("doc_id is not null and text is not null").select("doc_id", _version(), F.split("text", "\n").alias("lines"))
    numbered = F.transform("lines", lambda text, i: F.struct(i.alias("line"), F.trim(text).alias("text")))
    rows = rows.select(*_DOC, F.posexplode(F.filter(numbered, lambda x: x["text"] != "")).alias("at", "x"))
    words = F.size(F.split(F.col("x.text"), r"\s+"))
    rows = rows.select(*_DOC, "at", F.col("x.line").alias("line"), F.xxhash64("x.text").alias("name"), words.alias("words"))
    return rows.dropDuplicates([*_DOC, "at"])


def _repeated(runs: DataFrame) -> DataFrame:
    """Runs whose name occurs again, with the place of its first occurrence."""
    place = F.struct(*_DOC, "at")
    first = runs.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return runs.join(first, "name")


def _shortest(lines: DataFrame, run_words: int) -> DataFrame:
    """The shortest runs with ``run_words`` words that begin and that end at each of the repeated ``lines``.

    Together they cover every repeated run that has so many words.
    """
    order = Window.partitionBy(*_DOC).orderBy("at")
    near = F.struct("at", "line", "last_line", "name", "words", "before")
    after, until = (F.collect_list(near).over(order.rowsBetween(*rows)) for rows in ((0, run_words - 1), (1 - run_words, 0)))
    # lines that occur once are missing, and no run goes on beyond them
    begun = F.filter("near", lambda x: (x["at"] - F.col("at") == x["nth"]) & (x["before"] - F.col("before") < run_words))
    rest = F.col("before") + F.col("words")
    ended = F.filter("near", lambda x: (F.col("at") - x["at"] == F.size("near") - 1 - x["nth"]) & (rest - x["before"] - x["words"] < run_words))
    found = []
    for lists, run in ((after, begun), (until, ended)):
        rows = lines.select("*", lists.alias("near"))
        rows = rows.withColumn("near", F.transform("near", lambda x, i: x.withField("nth", i)))
        rows = rows.select(*_DOC, run.alias("run")).select(*_DOC, "run", F.get("run", F.lit(0)).alias("a"), F.element_at("run", -1).alias("z"))
        words = F.col("z.before") + F.col("z.words") - F.col("a.before")
        found.append(rows.select(
            *_DOC, "a.at", "a.line", F.xxhash64(F.transform("run", lambda x: x["name"])).alias("name"), words.alias("words"),
            F.col("z.last_line").alias("last_line"), F.col("a.before").alias("before"), (F.col("z.at") + 1).alias("end"),
        ))
    return found[0].union(found[1]).where(F.col("words") >= run_words).distinct()


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Later copies of maximal repeated runs with at least ``run_words`` words.

    Columns: ``doc_id``, ``version`` (a hash of the text), numbers of the ``first_line`` and ``last_line``, ``words``,
    and ``source_id``, the document with the first occurrence. That is the one with the smallest id, then the smallest
    line. Rows that repeat count once; rows without an id or text have no runs.
    """
    length = 1
    runs = _lines(docs).select("*", F.col("line").alias("last_line"))
    # words of repeated lines before each; a repeated run has no others, so differences give its length
    before = F.sum("words").over(Window.partitionBy(*_DOC).orderBy("at")) - F.col("words")
    level = stored(_repeated(runs).withColumn("before", before).withColumn("end", F.col("at") + 1), "line-runs")
    levels = [level, _repeated(_shortest(level.drop("first"), run_words))]
    while not level.isEmpty():
        half = level.select(*_DOC, (F.col("at") - length).alias("at"), F.col("name").alias("next"), F.col("words").alias("more"), F.col("last_line").alias("last"), F.col("end").alias("last_end"))
        runs = level.join(half, [*_DOC, "at"]).select(
            *_DOC, "at", "line", F.xxhash64("name", "next").alias("name"), (F.col("words") + F.col("more")).alias("words"), F.col("last").alias("last_line"), "before", F.col("last_end").alias("end")
        )
        length *= 2
        level = stored(_repeated(runs), "line-runs")
        levels.append(level)

    copies = [
        x.where(F.struct(*_DOC, "at") > F.col("first")).select(
            *_DOC, "at", "end", "line", "last_line", "before", (F.col("before") + F.col("words")).alias("until"),
            F.col("first.doc_id").alias("source_id"), F.col("first.version").alias("source_version"), (F.col("at") - F.col("first.at")).alias("shift"),
        )
        for x in levels
    ]
    # copies at one distance from one source that overlap or touch are parts of one run
    group = [*_DOC, "source_id", "source_version", "shift"]
    order = Window.partitionBy(*group).orderBy("at", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = reduce(DataFrame.union, copies).withColumn("new", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int"))
    rows = rows.withColumn("run", F.sum("new").over(order))
    joined = rows.groupBy(*group, "run").agg(F.min("line").alias("first_line"), F.max("last_line").alias("last_line"), (F.max("until") - F.min("before")).alias("words"))
    return joined.where(F.col("words") >= run_words).select(*_DOC, "first_line", "last_line", "words", "source_id")


def without_repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``; ``n_chars`` follows where there is one.

    Documents that lose all their lines go; those that were blank before stay as they are, as do rows without an id.
    """
    spans = repeated_runs(docs, run_words).groupBy(*_DOC).agg(F.collect_set(F.struct("first_line", "last_line")).alias("spans"))
    marked = docs.select(F.struct("*").alias("row"), "doc_id", _version()).join(spans, _DOC, "left")
    inside = F.filter(
        F.split("row.text", "\n"),
        lambda text, i: ~F.exists("spans", lambda s: (i >= s["first_line"]) & (i <= s["last_line"])),
    )
    marked = marked.withColumn("kept", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.array_join(inside, "\n")))
    marked = marked.where(F.col("spans").isNull() | (F.trim(F.translate("kept", "\n", " ")) != ""))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return marked.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
