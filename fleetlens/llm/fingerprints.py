"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in expressions.

A text is the bag of its lower-cased words, weighted by their counts. Two fingerprints agree in a
sample with a probability equal to the bags' generalised Jaccard similarity: the sum of the smaller
weights over the sum of the greater.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import row_key, text_of, split_words
from fleetlens.operators.fences import with_computed_once

NUM_SAMPLES = 64

_DIGITS = 8
_UNIFORM_STEPS = 2**16


def weighted_terms(rows: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """One row per distinct word: its hash ``term`` and its ``weight``.

    Words are counted inside their row, without a shuffle. A text without words has a null term.
    """
    hashes = F.sort_array(
        F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word))
    )
    bags = with_computed_once(rows, hashes=hashes).select(*keys, "hashes")
    hashes, ends = F.col("hashes"), F.col("ends")
    marks = F.transform(
        hashes,
        lambda term, at: F.when(term == F.get(hashes, at + 1), 0).otherwise(at + 1),
    )
    terms = F.transform(
        ends,
        lambda end, at: F.struct(
            hashes[end - 1].alias("term"),
            (end - F.coalesce(F.get(ends, at - 1), F.lit(0))).alias("weight"),
        ),
    )
    counted = with_computed_once(bags, ends=F.array_remove(marks, 0))
    return counted.select(*keys, F.inline_outer(terms))


def _weighted_minhash(sample: int) -> Column:
    """The least draw among a text's terms, which identifies the sampled term and level.

    Term and sample fix four uniform numbers. Then r = -ln(u1 u2) and c = -ln(u3 u4) follow
    Gamma(2, 1), and b = -ln(u2) / r is uniform and independent of r. The level of a weight is
    t = floor(ln(weight) / r + b), and the draw is c exp(-r (t - b + 1)) = c u1 (u1 u2)**t.

    Every term is drawn. The level is also the least t with weight u1 (u1 u2)**t < 1, which finds
    the common levels up to 2 without a logarithm. A text without words has a null draw.
    """
    bits = f"xxhash64(term ^ {sample})"
    u1, u2, u3, u4 = (
        f"(((shiftright({bits}, {shift}) & {_UNIFORM_STEPS - 1}) + 0.5D) * {1 / _UNIFORM_STEPS}D)"
        for shift in (0, 16, 32, 48)
    )
    step = f"({u1} * {u2})"
    power = f"pow({step}, floor(log({step}, {u2} / weight)))"
    for low_power in (f"({step} * {step})", step, "1D"):
        power = f"if(weight * {u1} * {low_power} < 1, {low_power}, {power})"
    return F.expr(f"min(-ln({u3} * {u4}) * {u1} * {power})")


def compute_fingerprints(
    terms: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Per key, the ``fingerprint`` of its weighted terms: eight hexadecimal digits per sample."""
    prepared = terms.select(
        *keys,
        F.coalesce("term", F.lit(0)).alias("term"),
        F.col("weight").cast("double").alias("weight"),
    )
    draws = [
        _weighted_minhash(sample).alias(f"draw_{sample}") for sample in range(samples)
    ]
    digits = F.transform(
        F.array(*[f"draw_{sample}" for sample in range(samples)]),
        lambda draw: F.right(F.lpad(F.hex(F.xxhash64(draw)), 16, "0"), F.lit(_DIGITS)),
    )
    sampled = prepared.groupBy(*keys).agg(*draws)
    return sampled.select(*keys, F.lower(F.array_join(digits, "")).alias("fingerprint"))


def fingerprint_documents(docs: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """``doc_id`` and ``fingerprint``, once for rows that repeat an id and a text.

    Equal texts have equal fingerprints. Null, empty and blank texts share one that agrees with no
    other. Further input columns are left out.
    """
    keys = ["doc_id", "digest"]
    rows = docs.select("doc_id", *row_key(), text_of().alias("text"))
    return compute_fingerprints(
        weighted_terms(rows, keys, F.col("text")), keys, samples
    ).drop("digest")


def fingerprint_versions(
    rows: DataFrame,
    keys: Sequence[str],
    versions: Mapping[str, str],
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Fingerprint several texts of each row side by side, such as a draft and its revision.

    ``keys`` identify a row, and ``versions`` names the text column behind each result column. Null
    texts count as empty, and further columns are left out. Rows that are already partitioned by
    some of the keys are not shuffled.
    """
    names = [f"key_{number}" for number in range(len(keys))]
    texts = F.posexplode(F.array(*map(text_of, versions.values())))
    each = rows.select(*keys, texts).toDF(*names, "version", "text")
    version_keys = [*names, "version"]
    sampled = compute_fingerprints(
        weighted_terms(each, version_keys, F.col("text")), version_keys, samples
    )
    side_by_side = [
        F.max(F.when(F.col("version") == at, F.col("fingerprint")))
        for at in range(len(versions))
    ]
    return sampled.groupBy(*names).agg(*side_by_side).toDF(*keys, *versions)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of samples in which two fingerprints agree."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS))
    left, right = left.cast("binary"), right.cast("binary")
    agreed = F.filter(
        starts,
        lambda at: F.substring(left, at, _DIGITS) == F.substring(right, at, _DIGITS),
    )
    return F.size(agreed) / F.size(starts)
