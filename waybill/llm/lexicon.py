"""Learn word lists for quality rules from labelled documents, using only built-in Spark functions.

A hand-written list covers one language. A learned list contains the terms, in any space-delimited
language, that occur in flagged documents and almost never in clean ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.session import cached

MAX_TERM_LENGTH = 40


def extract_terms(text: Column) -> Column:
    """Tokenise ``text`` into lower-cased runs of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def learn_terms(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    ids_per_label: int = 2500,
    min_documents: int = 4,
    min_lift: float = 20,
    max_terms: int = 1000,
    max_clean_rate: float = 1 / 4000,
) -> list[str]:
    """Return terms indicating documents whose ``label_col`` in ``labels`` is 1, strongest first.

    Up to ``ids_per_label`` flagged and as many clean ``doc_id``s are sampled by hash. A term must
    occur in at least ``min_documents`` flagged texts, at ``min_lift`` times its rate in clean ones.
    From the top ``max_terms``, terms are selected greedily while their combined rate in clean text
    stays within ``max_clean_rate``, so noisy labels give a short list rather than a harmful one.

    Duplicate texts count once, and an id with both labels is treated as flagged. Null ids, texts
    and labels are ignored. The list is empty unless there are both flagged and clean texts.
    """
    counts = _count_terms(_sample_labelled_docs(docs, labels, label_col, ids_per_label))
    with cached(counts):
        total_flagged, total_clean = counts.agg(
            F.sum("flagged"), F.sum("clean")
        ).first()
        if not total_flagged or not total_clean:
            return []
        # Smooth with a pseudocount of 0.5 to account for clean texts outside the sample.
        clean_rate = (F.col("clean") + 0.5) / total_clean
        top_terms = (
            counts.filter(F.col("documents") >= min_documents)
            .filter(F.col("flagged") / total_flagged >= min_lift * clean_rate)
            .orderBy((F.col("documents") / clean_rate).desc(), "term")
            .select("term", clean_rate)
            .take(max_terms)
        )
    terms, cumulative_rate = [], 0.0
    for term, rate in top_terms:
        if cumulative_rate + rate <= max_clean_rate:
            terms.append(term)
            cumulative_rate += rate
    return terms


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` ids per label and return their distinct texts with ``is_flagged``."""
    doc_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("is_flagged")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max("is_flagged").alias("is_flagged")
    )
    flagged, clean = (
        doc_labels.filter(F.col("is_flagged") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
        for value in (True, False)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(flagged.union(clean)), "doc_id"
    )
    return sample.select("text", "is_flagged").distinct()


def _count_terms(sample: DataFrame) -> DataFrame:
    """Count each term's ``flagged`` and ``clean`` occurrences, and its flagged ``documents``."""
    flagged_text_hash = F.when(F.col("is_flagged"), F.xxhash64("text")).alias("holder")
    texts = sample.select(
        flagged_text_hash, extract_terms(F.col("text")).alias("terms")
    )
    return (
        texts.select("holder", F.explode_outer("terms").alias("term"))
        .filter(F.length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(
            F.count("holder").alias("flagged"),
            F.count_if(F.col("holder").isNull()).alias("clean"),
            F.count_distinct("holder").alias("documents"),
        )
    )
