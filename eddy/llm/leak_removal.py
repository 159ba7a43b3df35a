"""Finds benchmark questions in a corpus, also with changed numbers and names.

Texts become templates: numbers, names and units turn into typed
placeholders.  Windows of eight words are joined by hash, once as they stand
and once as templates.  Where a question lines up with a document only as a
template, every name or number of the question must stand for the same one
throughout the document's passage; otherwise the likeness is chance.  Windows
that agree word for word always count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import checkpointed
from eddy.llm.words import bind, small, table, text_key

WINDOW_WORDS = 8
#: A template needs this many words that are not placeholders.
MIN_PLAIN_WORDS = 4
#: A leak covers this share of a question's windows, or that of its words.
MIN_COVERAGE = 0.5
MIN_WORD_COVERAGE = 0.8

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs ms kb mb gb tb w kw mw v hz khz mhz ghz"
    " inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres"
    " gram grams kilogram kilograms ounce ounces pound pounds ton tons liter liters litre litres gallon gallons"
    " second seconds minute minutes hour hours day days week weeks month months year years"
    " cent cents dollar dollars euro euros percent degree degrees"
).split()


def plain_words(text: Column) -> Column:
    """Words without punctuation."""
    return F.split(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " ")), " ")


def template_word(word: Column) -> Column:
    """``#n`` for a word with a digit, ``#p`` for a capitalised one, ``#u``
    for a unit, otherwise the word in lower case.

    A name that begins a sentence can't be told from any other word there, so
    both become placeholders.
    """
    lower = F.lower(word)
    return F.when(word.rlike("[0-9]"), "#n").when(lower != word, "#p").when(lower.isin(UNITS), "#u").otherwise(lower)


def _windows(keys: Column) -> Column:
    """Hashes of all runs of eight keys, in order; one for fewer keys."""

    def paired(keys: Column, distance: int) -> Column:
        return bind(keys, lambda k: F.zip_with(k, F.slice(k, distance + 1, F.size(k)), lambda a, b: F.xxhash64(a, b)))

    return bind(paired(paired(paired(keys, 1), 2), 4), lambda k: F.slice(k, 1, F.greatest(F.size(k) - WINDOW_WORDS + 1, F.lit(1))))


def window_keys(words: Column) -> tuple[Column, Column]:
    """Keys of all windows of eight words, as they stand but for their case,
    and as templates.  Both are equal where a window has no placeholder."""
    return _windows(F.transform(words, lambda w: F.xxhash64(F.lower(w)))), _windows(F.transform(words, lambda w: F.xxhash64(template_word(w))))


def _question_windows(questions: DataFrame) -> DataFrame:
    """(item_id, length, windows, templates, window, exact, key, values, cut):
    each window of a question by its own words and, if it has placeholders
    and enough other words, as a template."""
    words = questions.select("item_id", plain_words(F.col("text")).alias("words")).where("words != array('')")
    words = words.withColumn("template", F.transform("words", template_word))
    each = words.select("item_id", "words", "template", F.posexplode(F.arrays_zip(*[k.alias(n) for k, n in zip(window_keys(F.col("words")), "et")])).alias("window", "k"))
    cut = F.slice("template", F.col("window") + 1, WINDOW_WORDS)
    each = each.withColumn("cut", cut).withColumn("plain", F.size(F.filter("cut", lambda w: ~w.startswith("#"))))
    each = each.withColumn("as_template", F.col("plain") >= F.least(F.lit(MIN_PLAIN_WORDS), F.size("template")))
    counts = each.groupBy("item_id").agg(F.countDistinct("window").alias("windows"), F.countDistinct(F.when(F.col("as_template"), F.col("window"))).alias("templates"))
    exact = F.struct(F.lit(True).alias("exact"), F.col("k.e").alias("key"))
    likened = F.when(F.col("as_template") & (F.col("k.t") != F.col("k.e")), F.struct(F.lit(False).alias("exact"), F.col("k.t").alias("key")))
    forms = each.withColumn("form", F.explode(F.array_compact(F.array(exact, likened)))).dropDuplicates(["item_id", "window", "form"])
    return forms.join(counts, "item_id").select(
        "item_id", F.size("words").alias("length"), "windows", "templates", "window", "as_template", "form.*", F.slice("words", F.col("window") + 1, WINDOW_WORDS).alias("values"), "cut"
    )


def _unlike_slots(texts: DataFrame, matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Alignments (node, item_id, shift) in which one value of the question
    stands for several values of the document."""
    slotted = windows.where("NOT exact").select("item_id", "window", "values", "cut")
    hits = matches.where("NOT exact").join(slotted, ["item_id", "window"])
    wanted = hits.select("node").distinct()
    found = texts.join(small(wanted), "node").dropDuplicates(["node"]).select("node", plain_words(F.col("text")).alias("words"))
    pairs = F.arrays_zip("cut", "values", F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("others"))
    slots = found.join(hits, "node").select("node", "item_id", "shift", F.explode(pairs).alias("slot")).where("slot.cut LIKE '#%'")
    one = slots.groupBy("node", "item_id", "shift", "slot.cut", F.lower("slot.values").alias("value"))
    return one.agg(F.min(F.lower("slot.others")).alias("a"), F.max(F.lower("slot.others")).alias("b")).where("a != b").select("node", "item_id", "shift").distinct()


def _quoted_short(texts: DataFrame, questions: DataFrame) -> DataFrame | None:
    """(node, item_id, coverage) for each text that quotes a question shorter
    than a window word for word; None if there are no such questions."""

    def said(text: Column) -> Column:
        return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def runs(words: Column, length: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - length + 1)
        return F.when(F.size(words) >= length, F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, length))))

    short = questions.select("item_id", said(F.col("text")).alias("words")).where((F.size("words") < WINDOW_WORDS) & F.expr("words != array('')"))
    short = checkpointed(short.select("item_id", F.size("words").alias("length"), F.xxhash64("words").alias("key")).distinct())
    lengths = sorted(r.length for r in short.select("length").distinct().collect())
    if not lengths:
        return None
    keys = bind(said(F.col("text")), lambda w: F.array_distinct(F.flatten(F.array_compact(F.array(*[runs(w, n) for n in lengths])))))
    found = texts.select("node", F.explode(keys).alias("key")).join(small(short.select("item_id", "key")), "key")
    return found.select("node", "item_id", F.lit(1.0).alias("coverage"))


def leaked_texts(texts: DataFrame, questions: DataFrame, coverage: float = MIN_COVERAGE) -> DataFrame:
    """(node, item_id, coverage) for each text that has a question.

    ``texts`` has a column ``text``, ``questions`` item_id and text; ``node``
    is ``text_key`` of the text.  ``coverage`` is the share of the question's
    windows found in the text; four fifths of its words are enough too, as
    one changed word breaks eight windows.  Null and empty texts hold nothing
    and match nothing.  Questions shorter than a window match texts that quote
    them whole, word for word, or consist of the same template; one of a word
    or two is therefore found wherever these words stand together.
    """
    keyed = texts.select(text_key(F.col("text")).alias("node"), "text").where("text IS NOT NULL")
    windows = checkpointed(_question_windows(questions))
    # Exact keys first, then those templates that differ from them.
    keys = bind(plain_words(F.col("text")), lambda words: F.struct(*[k.alias(n) for k, n in zip(window_keys(words), "et")]))
    both = bind(keys, lambda k: F.struct(F.size(k["e"]).alias("n"), F.concat(k["e"], F.zip_with(k["e"], k["t"], lambda e, t: F.when(e != t, t))).alias("keys")))
    seen = keyed.select("node", both.alias("k")).select("node", "k.n", F.posexplode("k.keys").alias("place", "key"))
    seen = seen.join(small(windows.select("key").distinct()), "key").select("node", (F.col("place") % F.col("n")).alias("at"), "key")
    seen = checkpointed(seen.distinct())
    matches = seen.join(small(windows.select("key", "item_id", "window", "as_template", "exact")), "key").withColumn("shift", F.col("at") - F.col("window"))
    if not windows.where("NOT exact").isEmpty():
        unlike = _unlike_slots(keyed, matches, windows).withColumn("exact", F.lit(False))
        matches = matches.join(unlike, ["node", "item_id", "shift", "exact"], "left_anti")
    found = matches.groupBy("node", "item_id").agg(
        F.sort_array(F.collect_set("window")).alias("found"), F.countDistinct(F.when(F.col("as_template"), F.col("window"))).alias("found_templates")
    )
    totals = windows.select("item_id", "length", "windows", "templates").distinct()
    # A window covers its eight words, or those up to the next window found.
    steps = F.zip_with(F.slice("found", 2, F.size("found")), F.slice("found", 1, F.size("found") - 1), lambda later, at: F.when(later - at < WINDOW_WORDS, later - at).otherwise(F.lit(WINDOW_WORDS)))
    words = F.aggregate(steps, F.lit(WINDOW_WORDS), lambda total, step: total + step) / F.col("length")
    share = F.greatest(F.size("found") / F.col("windows"), F.try_divide("found_templates", "templates"))
    found = found.join(small(totals), "item_id").select("node", "item_id", share.alias("coverage"), words.alias("words"))
    found = found.where((F.col("coverage") >= coverage) | (F.col("words") >= MIN_WORD_COVERAGE)).drop("words")
    quoted = _quoted_short(keyed, questions)
    return found if quoted is None else found.union(quoted).groupBy("node", "item_id").agg(F.max("coverage").alias("coverage"))


def leaked_documents(docs: DataFrame, questions: DataFrame, **options) -> DataFrame:
    """(doc_id, item_id, coverage) for each document with a question."""
    found = checkpointed(leaked_texts(docs.select("text"), questions, **options))
    return docs.select("doc_id", text_key(F.col("text")).alias("node")).join(small(found), "node").select("doc_id", "item_id", "coverage")


def without_leaks(docs: DataFrame, questions: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a question."""
    found = checkpointed(leaked_texts(docs.select("text"), questions, **options).select("node").distinct())
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("node"))
    return rows.join(small(found), "node", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return leaked_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))
