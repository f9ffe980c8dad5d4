"""Benchmark passages in documents, by winnowed word fingerprints.

Both sides keep the least hash of every few neighbouring word k-grams. Whatever
span of words two texts share, both keep the same k-gram of it, so an equality
join of the kept hashes misses none. Each hit is then extended on both sides and
counts where the whole span agrees. All steps are column expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import stored

#: Words of the k-grams that are hashed.
GRAM = 5
#: Low bits of a fingerprint that hold its position; those above hold the hash.
_PLACE = (1 << 28) - 1


def words(text: Column) -> Column:
    """Words of a text: digits, letters and every character beyond ASCII, with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _at_each(last: Column, value: Callable[[Column], Column]) -> Column:
    """``value`` of each position from 0 to ``last``; empty if there is none."""
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), value)).otherwise(F.array().cast("array<long>"))


def _gram_hashes(tokens: Column, gram: int, span: int) -> Column:
    """For each k-gram a long with its hash above and its position below, which settles ties."""
    return _at_each(
        F.size(tokens) - gram,
        lambda i: F.xxhash64(F.lit(span), *[F.get(tokens, i + j) for j in range(gram)]).bitwiseAND(~_PLACE).bitwiseOR(i.cast("long")),
    )


def _winnowed(hashes: Column, neighbours: int) -> Column:
    """The least of every ``neighbours`` hashes in a row, each once."""
    if neighbours == 1:
        return hashes
    return F.array_distinct(_at_each(F.size(hashes) - neighbours, lambda i: F.least(*[F.get(hashes, i + j) for j in range(neighbours)])))


def fingerprints(texts: DataFrame, spans: list[int]) -> DataFrame:
    """A row for each kept k-gram of ``tokens``: its ``hash`` and ``place``, and the words ``near`` it from word ``start`` on.

    For each length in ``spans``, texts that share so many words in a row share a
    hash among the rows with that ``span``. ``near`` reaches as far as any such span
    around the k-gram. Other columns stay. A text has one row more, whose hash no
    k-gram has, so that none is without a row.
    """
    others = [F.col(column) for column in texts.columns if column != "tokens"]
    grams = {f"_{span}": _gram_hashes(F.col("tokens"), min(GRAM, span), span) for span in spans}
    kept = texts.withColumns(grams).withColumns({f"_{span}": _winnowed(F.col(f"_{span}"), span - min(GRAM, span) + 1) for span in spans})

    def around(span: int) -> Callable[[Column], Column]:
        gram = min(GRAM, span)
        reach = span - gram

        def row(print_: Column) -> Column:
            place = print_.bitwiseAND(_PLACE).cast("int")
            start = F.greatest(place - reach, F.lit(0))
            near = F.slice("tokens", start + 1, place + gram + reach - start)
            return _print(print_.bitwiseAND(~_PLACE), F.lit(span), place, start, near)

        return row

    whole = _print(F.xxhash64(*others).bitwiseOR(1), F.lit(0), F.lit(0), F.lit(0), F.array().cast("array<long>"))
    prints = [F.transform(f"_{span}", around(span)) for span in spans]
    return kept.select(*others, F.inline(F.concat(F.array(whole), *prints)))


def _print(*values: Column) -> Column:
    return F.struct(*[value.alias(name) for value, name in zip(values, ("hash", "span", "place", "start", "near"))])


def _covered() -> Column:
    """Numbers of a text's words in those spans around a shared k-gram on which text and item agree."""
    span = F.col("span")

    def agrees(before: Column) -> Column:
        at, item_at = F.col("place") - before - F.col("start"), F.col("item_place") - before - F.col("item_start")
        here = F.when((at >= 0) & (item_at >= 0), F.slice("near", F.greatest(at, F.lit(0)) + 1, span))
        return (F.size(here) == span) & (here == F.slice("item_near", F.greatest(item_at, F.lit(0)) + 1, span))

    starts = F.filter(F.sequence(F.lit(0), span - F.least(F.lit(GRAM), span)), agrees)
    return F.array_distinct(F.flatten(F.transform(starts, lambda before: F.sequence(F.col("place") - before, F.col("place") - before + span - 1))))


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """How much of each document repeats benchmark items.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    Returns ``key``, ``n_words``, ``n_hit`` (words inside any occurrence of a window)
    and ``items`` (sorted texts of the item keys that occur), one row for each row
    given, repeated ones too. Null texts have no words. Items without a key hit words but
    are not listed; repeated items count once. Words are compared by 64-bit hashes.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text")).alias("row")
    size = F.size("tokens")
    texts = docs.select(row, _word_hashes(F.col(text)).alias("tokens")).withColumn("n_words", size.cast("long"))
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), _word_hashes(F.col(item_text)).alias("tokens"))
    items = items.withColumn("item_span", F.least(size, F.lit(window))).filter("item_span > 0")
    spans = sorted({window, *(n for (n,) in items.select("item_span").distinct().collect())})  # window different numbers at most
    of_items = fingerprints(items, spans).filter("span = item_span").drop("span", "item_span")
    of_items = of_items.withColumnsRenamed({"place": "item_place", "start": "item_start", "near": "item_near"})
    found = fingerprints(texts, spans).join(of_items, "hash", "left").filter("span = 0 or item_near is not null")
    covered = F.when(F.col("span") > 0, _covered())
    hits = found.select("row", "n_words", "item", "span", F.explode_outer(covered).alias("word"))
    listed = F.when(F.col("word").isNotNull(), F.col("item"))
    found = hits.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.size(F.collect_set("word")).cast("long").alias("n_hit"), F.sort_array(F.collect_set(listed)).alias("items"),
        F.count_if(F.col("span") == 0).cast("int").alias("repeats"),  # each given row has one row of span 0
    )
    each = F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias("each")
    return found.select(F.col("row.key").alias(key), "n_words", "n_hit", "items", each).drop("each")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose key has no text that repeats a window of the benchmark, with all their columns.

    Rows with a null key stay, as does each repeat of a kept row.
    """
    # Stored, so that their size is known: the texts need no shuffle if few keys go.
    hit = stored(benchmark_overlap(docs, benchmark, window, key, text).filter("n_hit > 0").select(key).distinct())
    return docs.join(hit, key, "left_anti").select(docs.columns)
