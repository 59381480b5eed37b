"""Document fingerprints by consistent weighted sampling, using only built-in Spark functions.

A text is a bag of lowercase words weighted by term frequency. For each sample, every word draws
r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1) from its hash, and the word that minimises

    a = c / exp(r (t - beta + 1)),  where  t = floor(ln(weight) / r + beta),

gives the sample (word, t). Two texts match on a sample with probability sum(min) / sum(max) of
their weights, which is their generalised Jaccard similarity (Ioffe, 2010).

Long runs without whitespace are split further: into character bigrams for scripts written without
spaces, and into fixed-length chunks for ASCII, such as encoded data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rackrank.llm.expressions import join_results, let, row_key, text_or_empty, words

SAMPLES = 32

# The Unicode blocks of Thai and Lao, Myanmar, Khmer, CJK punctuation and kana, and the ideographs.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}]"

# Runs longer than this many bytes are split.
LONGEST_WORD = 32

# Aggregate samples in bands of 2^BAND_BITS, since each draw is evaluated by every aggregate column.
BAND_BITS = 3

# A text's minimum a is exponentially distributed with the total weight as its rate. It exceeds this
# multiple of its mean with probability e^-20, so draws known to be higher are pruned before any
# logarithms are computed.
HOPELESS = 20.0

# ln(a) lies well within [-64, 64]. It is packed above a 32-bit sample, so min() acts as an argmin.
SCORE_RANGE, SCORE_STEPS = 64, 1 << 24
LOW_BITS = (1 << 32) - 1


def with_signatures(
    documents: DataFrame, samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Add ``signature``, an array of ``samples`` 32-bit values computed from the full ``text`` only.

    A text that is null or has no words gets an all-zero signature. Duplicate rows and rows with
    null or duplicate ids are preserved. An existing ``signature`` column is replaced, and other
    columns pass through. Empty input produces empty output.
    """
    texts = documents.select(row_key().alias("key"), "text").select("key.*", "text")
    keys = texts.columns[:-1]
    signatures = compute_signatures(texts, keys, samples, seed)
    joined = join_results(
        documents, signatures.select(struct(*keys).alias("key"), "signature")
    )
    return joined.withColumn("signature", signature_or_zeros("signature", samples))


def compute_signatures(
    texts: DataFrame, keys: Sequence[str], samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Return the ``keys`` and ``signature`` of each ``text`` that contains words.

    ``keys`` must uniquely identify a text. Words are never shuffled, only the minimum-score samples,
    and no shuffle is needed if the input is already partitioned by one of the keys.
    """
    terms = _compute_term_weights(texts, keys)
    draws = terms.withColumn("sample", explode(sequence(lit(0), lit(samples - 1))))
    draws = draws.withColumn(
        "bits", xxhash64(col("term") + col("sample") + seed * samples)
    )
    scored = _score_draws(
        draws.filter(_score_lower_bound() * col("total_weight") < HOPELESS)
    )

    min_draws = (
        F.min(
            when(
                col("sample").bitwiseAND((1 << BAND_BITS) - 1) == offset, col("packed")
            )
        )
        for offset in range(1 << BAND_BITS)
    )
    values = array(
        *(_unpack_sample(coalesce(min_draw, lit(0))) for min_draw in min_draws)
    )
    band = shiftright("sample", BAND_BITS).alias("band")
    bands = scored.groupBy(*keys, band).agg(values.alias("values"))
    ordered_values = flatten(
        sort_array(collect_list(struct("band", "values")))["values"]
    )
    return bands.groupBy(*keys).agg(
        F.slice(ordered_values, 1, samples).alias("signature")
    )


def signature_or_zeros(signature: Column | str, samples: int = SAMPLES) -> Column:
    return coalesce(signature, array_repeat(lit(0), samples))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of matching samples in two signatures."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature: Column | str) -> Column:
    digits = transform(
        signature, lambda value: lpad(F.hex(value.bitwiseAND(LOW_BITS)), 8, "0")
    )
    return lower(concat_ws("", digits))


def _unpack_sample(packed: Column) -> Column:
    return shiftright(shiftleft(packed, 32), 32).cast("int")


def _with_long_runs_cut(runs: Column) -> Column:
    """Split long runs into tokens. Short runs skip the regex, which is slow on a full text."""
    pattern = f"({UNSPACED}|[!-~]{{{LONGEST_WORD}}})(?=({UNSPACED}?))"

    def split_long_runs(long_runs: Column) -> Column:
        tokens = words(regexp_replace(concat_ws(" ", long_runs), pattern, " $1$2 "))
        short_runs = F.filter(runs, lambda run: octet_length(run) <= LONGEST_WORD)
        return when(size(long_runs) == 0, runs).otherwise(concat(short_runs, tokens))

    return let(
        F.filter(runs, lambda run: octet_length(run) > LONGEST_WORD), split_long_runs
    )


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``term, weight, total_weight`` by run-length encoding each text's sorted word hashes."""
    hashes, ends, end = map(col, ("hashes", "ends", "end"))
    terms = let(words(lower(text_or_empty())), _with_long_runs_cut)
    sorted_hashes = sort_array(transform(terms, lambda x: xxhash64(x)))
    end_markers = transform(
        hashes, lambda x, i: when(x == get(hashes, i + 1), -1).otherwise(i)
    )
    runs = (
        texts.select(*keys, explode(array(sorted_hashes)).alias("hashes"))
        .select("*", explode(array(array_remove(end_markers, -1))).alias("ends"))
        .select("*", posexplode(ends).alias("run", "end"))
    )
    return runs.select(
        *keys,
        # Reserve two bits so the sample index can be added without overflow.
        shiftright(get(hashes, end), 2).alias("term"),
        (end - coalesce(get(ends, col("run") - 1), lit(-1))).alias("weight"),
        size(hashes).alias("total_weight"),
    )


def _hash_to_uniforms(bits: Column) -> tuple[Column, Column]:
    """Derive two independent uniform values in (0, 1) from the halves of a 64-bit hash."""
    halves = shiftrightunsigned(bits, 32), bits.bitwiseAND(LOW_BITS)
    return tuple((half + 0.5) * 2.0**-32 for half in halves)


def _score_lower_bound() -> Column:
    """Return a lower bound on ``a`` in :func:`_score_draws`. At weight 1, ``a`` equals ``first``."""
    u, v = _hash_to_uniforms(col("bits"))
    return when(col("weight") == 1, u).otherwise(u * v / col("weight"))


def _score_draws(draws: DataFrame) -> DataFrame:
    """Add ``packed``, which sorts by ``a`` and holds a hash of (word, t) in its low bits.

    The sum of two exponentials is Gamma(2, 1), and the ratio of either to the sum is an independent
    uniform. The first two exponentials give c, and that ratio gives another exponential, which is
    combined with a third independent one to give r and beta.
    """
    (u, v), (w, _) = _hash_to_uniforms(col("bits")), _hash_to_uniforms(xxhash64("bits"))
    first, below, r, beta, t = map(col, ("first", "below", "r", "beta", "t"))
    log_a = col("log_c") - r * (t - beta + 1)
    score = floor(greatest(log_a + SCORE_RANGE, lit(0.0)) * SCORE_STEPS)
    return (
        draws.withColumns({"first": -log(1 - u), "below": -log(v)})
        .withColumn("log_c", log(first - log(w)))
        .withColumn("r", below + col("log_c") - log(first))
        .withColumn("beta", below / r)
        .withColumn("t", floor(log("weight") / r + beta))
        .withColumn(
            "packed", shiftleft(score, 32) + xxhash64("term", t).bitwiseAND(LOW_BITS)
        )
    )
