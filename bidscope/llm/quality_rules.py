"""Quality rules: repetition within a text, and lines that a host repeats across documents.

Lines are compared by a hash of their stripped, lower-case text.  A line found
in more than ``MAX_TEXTS`` different texts of one host is boilerplate; copies
of a whole text count once, so a popular document does not turn its own lines
into boilerplate.  A document is rejected when boilerplate makes up most of its
characters; :func:`clean_documents` returns the others without it.

Everything runs on built-in functions.  The texts are read once; the line hashes
and counts per document are saved and joined afterwards.

Defined cases: a null or empty text has no words and fails the base rules;
documents without a host form one host; repeated rows are judged each; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import KEY, read_documents, saved_table, with_new_text, with_whole_row

MIN_WORDS = 50
# Largest share, in percent, of words within repeated three-word windows.
MAX_REPEATED = 50
# Different texts of a host that may share a line.
MAX_TEXTS = 20
# Smallest share of characters that must be left without boilerplate.
MIN_LEFT = 0.3

_SPACE = r"[ \t-\r]"
_STRIPPED = " \t\n\x0b\f\r"


def _repeated_words(words: Column, grams: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Equal windows lie side by side once sorted; their places then cover up to
    three words each, fewer where the next one begins earlier.
    """
    placed = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), placed)


def _covered(places: Column) -> Column:
    steps = F.transform(places, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - x, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda a, x: a + x)


def text_measures(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its measures and ``lines``, the hash and length of each line, blank ones included."""
    words = F.array_remove(F.split("text", f"{_SPACE}+"), "")
    lines = F.split("text", "\n", -1)
    spelled = F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]"))
    split = rows.withColumns({"words": words, "spelled": spelled})
    grams = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    hashed = split.withColumn("grams", F.when(F.size("words") >= 3, grams))
    placed = hashed.withColumn("placed", _repeated_words(F.col("words"), F.col("grams")))
    repeated = F.filter("placed", lambda x, k: (
        F.coalesce(F.get("placed", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("placed", k + 1)["h"] == x["h"], F.lit(False))
    ))
    found = placed.withColumn("places", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    key = lambda x: F.xxhash64(F.lower(F.btrim(x, F.lit(_STRIPPED))))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("spelled") - F.size(F.array_distinct("spelled")),
        "n_repeat_words": F.coalesce(_covered(F.col("places")), F.lit(0)),
    }
    kept = [c for c in rows.columns if c != "text"]
    return found.select(
        *kept,
        *[c.cast("long").alias(n) for n, c in measures.items()],
        F.transform(lines, lambda x: F.struct(key(x).alias("line"), F.length(x).alias("chars"))).alias("lines"),
    )


def _host(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _verdicts(docs: DataFrame, host: str, max_texts: int, min_left: float) -> DataFrame:
    """Measures and verdict per row, and ``places``, the numbers of its boilerplate lines in order."""
    own = F.col("row")
    rows = with_whole_row(docs).select(
        F.monotonically_increasing_id().alias("row"), *KEY, own["doc_id"].alias("doc_id"), _host(own[host]).alias("host"),
        F.xxhash64(own["text"]).alias("copy"), F.coalesce(own["text"], F.lit("")).alias("text"),
    )
    measured = saved_table(text_measures(rows), "text-measures")
    blank = F.xxhash64(F.lit(""))
    lines = measured.select("row", "host", "copy", F.posexplode("lines").alias("place", "l"))
    lines = lines.select("row", "host", "copy", "place", "l.*").where(F.col("line") != blank)
    common = lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("texts")).where(F.col("texts") > max_texts)
    lost = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("chars").alias("lost"), F.sort_array(F.collect_list("place")).alias("places")
    )
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + F.when(x["line"] != blank, x["chars"]).otherwise(0))
    depleted = F.coalesce(F.col("lost"), F.lit(0)) > total * (1 - min_left)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.join(lost, "row", "left").withColumns({"base_failed": failed, "kept": ~failed & ~depleted})


def judge_documents(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS, min_left: float = MIN_LEFT) -> DataFrame:
    """Measures and verdict per document.

    ``base_failed`` marks fewer than 50 words or more than half of them in
    repeated three-word windows; ``kept`` also asks that at least ``min_left``
    of the line characters remain without the host's boilerplate.
    """
    return _verdicts(docs, host, max_texts, min_left).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def clean_documents(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS, min_left: float = MIN_LEFT) -> DataFrame:
    """The kept documents without their host's boilerplate lines: same columns, ``n_chars`` counted anew."""
    kept = _verdicts(docs, host, max_texts, min_left).where("kept").select(*KEY, "host", "places")
    rows = with_whole_row(docs).withColumn("host", _host(F.col("row")[host]))
    split = rows.join(kept.dropDuplicates([*KEY, "host"]), [*KEY, "host"]).withColumn("lines", F.split("row.text", "\n", -1))
    before = lambda k: F.coalesce(F.get("places", k - 1), F.lit(-1))
    # The stretches between boilerplate lines.
    stretches = F.transform(
        F.array_append("places", F.size("lines")), lambda p, k: F.slice("lines", before(k) + 2, p - before(k) - 1)
    )
    return with_new_text(split.withColumn("text", F.array_join(F.flatten(stretches), "\n")), F.col("places").isNotNull(), docs)


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document, its source taken as its host."""
    return judge_documents(read_documents(spark, base_dir))
