"""Rule-based quality filter: cheap rules first, in the order that rejects most per unit of cost.

All work is Spark SQL. Word, line and repetition counts come from array
functions over one text at a time, so nothing is shuffled however skewed the
corpus is.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it several times in `body`."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; blank texts have none."""
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window which occurs more than once in the text.

    Window hashes share a 64-bit value with their position in the low bits, so
    one primitive sort brings equal windows together; the full hashes are then
    compared before a window counts as repeated.
    """

    def covered(window: Column) -> Column:
        bits = F.ceil(F.log2(F.size(window) + F.lit(1))).cast("int")
        mask = F.expr("1L") * F.pow(F.lit(2), bits).cast("long") - 1

        def positions(low: Column) -> Column:
            ordered = F.sort_array(
                F.transform(window, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
            )

            def same(ranked: Column) -> Column:
                def window_at(key: Column) -> Column:
                    return F.get(window, key.bitwiseAND(low).cast("int"))

                def equal(key: Column, other: Column) -> Column:
                    near = key.bitwiseXOR(other).between(F.lit(0), low)
                    return F.coalesce(near & (window_at(key) == window_at(other)), F.lit(False))

                repeated = F.filter(
                    ranked,
                    lambda key, i: equal(key, F.get(ranked, i + 1)) | equal(key, F.get(ranked, i - 1)),
                )
                return let(
                    F.transform(repeated, lambda key: key.bitwiseAND(low)),
                    lambda p: F.size(
                        F.array_distinct(
                            F.concat(p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2))
                        )
                    ).cast("long"),
                )

            return let(ordered, same)

        return F.when(F.size(F.array_distinct(window)) == F.size(window), F.lit(0).cast("long")).otherwise(
            let(mask, positions)
        )

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - 3),
            lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)),
        ),
    )
    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(let(windows, covered))


def text_counts(text: Column) -> Column:
    """A struct of the base counts of one text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def default_rules(text: Column, counts: Column) -> dict[str, Column]:
    """Further reasons to reject a text; each rule is true for a bad text."""
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
    n = counts["n_words"]
    return {
        "symbols": counts["n_symbols"] * 10 > n,
        "word_length": (counts["word_chars"] < 2 * n) | (counts["word_chars"] > 15 * n),
        "capitals": capitals * 2 > counts["word_chars"],
        "repeated_lines": counts["n_dup_lines"] * 2 > F.size(F.split(text, "\n")),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejected rows per second on the sample, best first.

    Each rule runs alone over the sample once. Rules that reject nothing there
    come last, cheapest first. The order changes only the time a cascade takes,
    never which texts pass it.
    """
    ranked = []
    for name, failed in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.coalesce(failed, F.lit(False)))).first()[0]
        seconds = time.perf_counter() - began
        ranked.append((-rejected / seconds, seconds, name))
    return [name for _, _, name in sorted(ranked)]


def apply_rules(
    docs: DataFrame,
    text_col: str = "text",
    rules: Callable[[Column, Column], dict[str, Column]] = default_rules,
    sample_rows: int = 1000,
) -> DataFrame:
    """Add `counts`, `base_failed`, `failed_rule` and `kept` to every row.

    A text fails the base check with under 50 words, or with over half of its
    words in repeated three-word windows. The others run through the cascade:
    rules in the order measured on the first `sample_rows` rows, each evaluated
    only if all before it passed. Null and blank texts have no words and fail
    the base check. Columns of `docs` named like the added ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumn("counts", text_counts(text))
    options = rules(text, F.col("counts"))
    order = order_rules(counted.limit(sample_rows), options)
    cascade = F.lit(None).cast("string")
    for name in reversed(order):
        cascade = F.when(options[name], name).otherwise(cascade)
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (
        counted.withColumn("base_failed", (n < 50) | (100 * repeated > 50 * n))
        .withColumn("failed_rule", F.when(~F.col("base_failed"), cascade))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "counts.*", "base_failed", "kept", "failed_rule")
