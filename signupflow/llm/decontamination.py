"""Finding benchmark text in training documents with a positional index of test words.

Every benchmark window is searched by its rarest words, counted over all documents. Each
place where such a word stands in a document lines the window up with it: subtracting the
word's place in the window from its position gives the offset at which the window would
begin. If all words follow from there, the passage is an exact match; if most of them lie
within a few words of it, a proximity match. A window has one more search word than a match
may lack, so a passage is found whichever of its words were replaced.

Documents are split into words and compared where they lie; only matches move between
machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import staged, words

#: Search words that are broadcast at once, each with its window; a larger benchmark is searched in several passes.
BROADCAST_ROWS = 300_000
#: Share of a window's words that a proximity match must hold.
NEAR_SHARE = 0.8


def rarest_words(docs: DataFrame, benchmark: DataFrame, window: int, near_share: float) -> DataFrame:
    """The search words of every window, as rows of word, before, window, needed and ids.

    `before` is the word's first place in the window, `needed` the number of different words
    a match holds, and ids are the items with the window. A window that may lack k words has
    its k + 1 rarest ones here, without those that no document holds.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    span = F.least(F.lit(window), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - span + 1)
    windows = items.select("id", F.explode(F.transform(starts, lambda s: F.slice("words", s, span))).alias("window"))
    windows = staged(windows.groupBy("window").agg(F.collect_set("id").alias("ids")), "benchmark_windows")
    vocabulary = staged(windows.select(F.explode("window").alias("word")).distinct(), "benchmark_vocabulary")
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    places = windows.select("window", "ids", F.explode(F.array_distinct("window")).alias("word")).join(staged(counts, "benchmark_word_counts"), "word", "left")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    chosen = places.groupBy("window").agg(ranked.alias("ranked"), F.first("ids").alias("ids"))
    chosen = chosen.withColumn("needed", F.ceil(F.round(F.size("ranked") * F.lit(near_share), 6)).cast("int"))
    chosen = chosen.select("window", "needed", "ids", F.explode(F.slice("ranked", F.lit(1), F.size("ranked") - F.col("needed") + 1)).alias("rare"))
    chosen = chosen.where("rare.n > 0").select("rare.word", (F.array_position("window", F.col("rare.word")) - 1).cast("int").alias("before"), "window", "needed", "ids")
    return staged(chosen, "search_words")


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text)


def aligned_windows(docs: DataFrame, search_words: DataFrame, slack: int) -> DataFrame:
    """Every window that matches around one of its search words: doc_id, text_key, first, length, exact, ids.

    `first` is the position in the document at which the window begins.
    """
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("words"))
    places = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("position", "_word"))
    first = F.col("position") - F.col("before")
    begin = F.greatest(first - slack, F.lit(0))
    around = F.slice("words", begin + 1, first - begin + F.size("window") + slack)
    near = F.size(F.array_intersect("window", around)) >= F.col("needed")
    exact = (first >= 0) & (F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    passes = max(1, -(-search_words.count() // BROADCAST_ROWS))
    found = None
    for i in range(passes):
        searched = search_words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i)
        part = places.join(F.broadcast(searched), (F.col("_word") == F.col("word")) & near)
        part = part.select("doc_id", "text_key", first.alias("first"), F.size("window").alias("length"), exact.alias("exact"), "ids")
        found = part if found is None else found.union(part)
    return staged(found, "aligned_windows")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 5, near_share: float = NEAR_SHARE) -> DataFrame:
    """The documents that hold benchmark passages: doc_id, text_key, n_hit, items, near_items.

    A window is `window` consecutive words of an item; an item with fewer words, but not
    none, is one window. n_hit counts the words inside any occurrence of a window, items are
    the ids, as sorted text, of items with an occurring window, near_items those with a
    window of which a share of `near_share` of the words, whichever they are, stands within
    `slack` words of the window's place. An item without
    an id is searched too, and adds words but no id.
    """
    found = aligned_windows(docs, rarest_words(docs, benchmark, window, near_share), slack)

    def merged(lists: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(lists))))

    hit = F.sequence("first", F.col("first") + F.col("length") - 1)
    return found.groupBy("doc_id", "text_key").agg(
        F.size(merged(F.when(F.col("exact"), hit))).cast("long").alias("n_hit"),
        merged(F.when(F.col("exact"), F.col("ids"))).alias("items"),
        merged(F.col("ids")).alias("near_items"),
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 5) -> DataFrame:
    """One row per document: doc_id, n_words, and n_hit, items and near_items of `benchmark_matches`.

    NULL and empty texts have no words and no matches. Repeated rows each get their own row.
    """
    found = staged(benchmark_matches(docs, benchmark, window, slack), "benchmark_matches")
    found = found.withColumnsRenamed({"doc_id": "_doc", "text_key": "_text"})
    sized = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    joined = sized.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_text")), "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs`, in all their columns, whose text holds no benchmark window.

    Only exact matches count, and these hold all words of a window.
    """
    found = benchmark_matches(docs, benchmark, window, slack=0, near_share=1.0).where("n_hit > 0").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"))
    found = staged(found, "contaminated_documents")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_key(F.col("text")) == F.col("_text")), "left_anti")
