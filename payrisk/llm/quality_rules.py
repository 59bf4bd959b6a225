"""Quality rules for documents, with a verdict on their hosts.

Each document is measured and held against fixed rules. The share of failing documents of each host
is then shrunk towards the share of all hosts, by a beta prior fitted to the hosts themselves, so a
host with three documents isn't condemned for three failures. Documents of a host that fails as a
whole go, whatever they look like on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import filled, let, words
from payrisk.session import new_run_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host of which more than half must be expected to fail is no source of good documents.
MAX_HOST_FAILURE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more.

    Sorting the runs' hashes shows which repeat. Few do in most texts, and a scan of that short list
    finds their places; where many do, the hashes are sorted once more with their places.
    """
    n = F.size(tokens)
    runs = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    following = lambda ordered: F.slice(ordered, 2, F.size(ordered))
    covered = lambda runs_at: F.size(F.array_distinct(F.flatten(F.filter(runs_at, lambda x: x.isNotNull()))))
    words_at = lambda i: F.array(i, i + 1, i + 2)

    def by_list(hashes: Column, repeated: Column) -> Column:
        return covered(F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), words_at(i))))

    def by_place(ordered: Column) -> Column:
        return covered(F.zip_with(ordered, following(ordered), lambda a, b: F.when(
            a["h"] == b["h"], F.concat(words_at(a["i"]), words_at(b["i"])))))

    def count(hashes: Column, repeated: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(repeated) == 0, 0).when(F.size(repeated) <= 32, by_list(hashes, repeated)).otherwise(
            let(F.sort_array(placed), by_place))

    repeats = lambda hashes: let(F.sort_array(hashes), lambda ordered: F.array_distinct(F.filter(
        F.zip_with(ordered, following(ordered), lambda a, b: F.when(a == b, a)), lambda x: x.isNotNull())))
    return F.when(n < 4, 0).otherwise(
        let(runs, lambda hashes: let(repeats(hashes), lambda repeated: count(hashes, repeated)))).cast("long")


def measures(text: Column) -> Column:
    """A struct of the measures of one text; all are 0 for null and blank texts."""
    text = filled(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.aggregate(tokens, F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).alias("n_repeat_words")))


def fails_rules(measured: Column) -> Column:
    """Whether a document is too short or mostly repeats itself."""
    return (measured["n_words"] < MIN_WORDS) | (
        100 * measured["n_repeat_words"] > MAX_REPEAT_PERCENT * measured["n_words"])


def host_failure_rates(hosts: DataFrame) -> DataFrame:
    """``host, documents, failures`` with ``failure_rate``, the mean of each host's beta posterior.

    The prior has the hosts' mean rate and the variance between hosts (method of moments). Where
    they don't differ, or there is one host only, the prior weighs as much as 10,000 documents.
    """
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"),
                      F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"))
    spread = F.col("mean") * (1 - F.col("mean"))
    strength = F.when(F.col("variance") * 10_001 <= spread, 10_000.0).otherwise(
        F.greatest(F.try_divide(spread, "variance") - 1, F.lit(1.0)))
    prior = prior.select("mean", strength.alias("strength"))
    # the prior is one row by construction
    return hosts.join(F.broadcast(prior)).select(
        "host", "documents", "failures",
        ((F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength")))
        .alias("failure_rate"))


def measure_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every input row with its measures and ``base_failed``, whether it fails the rules.

    Input columns named like an output give way to it. An empty table gives an empty result.
    """
    measured = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                           measures(docs[f"`{text_col}`"]).alias("m"))
    results = {name: F.col(f"m.{name}") for name in MEASURES} | {"base_failed": fails_rules(F.col("m"))}
    return measured.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in results],
                           *[value.alias(name) for name, value in results.items()])


def judge_hosts(measured: DataFrame, host_col: str = "source",
                max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measured documents with ``host_failure_rate`` and ``kept``.

    A document is kept unless it fails the rules or its host's shrunk failure rate exceeds
    ``max_host_failure``. Documents without a host are judged on their own. The measures are read
    twice; store them first where they cost more than that.
    """
    spark = measured.sparkSession
    # Written, so that Spark knows the table's true size when it picks the join below.
    path = f"{new_run_dir(spark, 'host-rules')}/hosts"
    hosts = measured.select(F.col(f"`{host_col}`").alias("host"), "base_failed").filter("host is not null") \
        .groupBy("host").agg(F.count("*").alias("documents"), F.count_if("base_failed").alias("failures"))
    host_failure_rates(hosts).write.parquet(path)
    rates = spark.read.parquet(path).select(F.col("host").alias("judged_host"), "failure_rate")
    rows = measured.select(F.struct(*[measured[f"`{c}`"] for c in measured.columns]).alias("row"))
    judged = rows.join(rates, F.col(f"row.`{host_col}`") == F.col("judged_host"), "left")
    results = {"host_failure_rate": F.col("failure_rate"), "kept": ~F.col("row.base_failed") & (
        F.coalesce("failure_rate", F.lit(0.0)) <= max_host_failure)}
    return judged.select(*[F.col(f"row.`{c}`").alias(c) for c in measured.columns if c.lower() not in results],
                         *[value.alias(name) for name, value in results.items()])
