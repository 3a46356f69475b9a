"""Toxicity scoring with a bag-of-subwords classifier (`subword_classifier`) trained on labelled documents."""

import math
import pickle

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import add_package_to_worker_path, with_text_metrics
from tillhouse.llm.corpus import doc_id_as_long, sanitized_text
from tillhouse.llm.spans import SPAN_LIST_TYPE, build_span_lists
from tillhouse.llm.subword_classifier import SubwordClassifier, TrainingConfig
from tillhouse.operators.sampling import seeded_hash
from tillhouse.sources.files import ScratchSpace

_EXAMPLES_PER_SHARD = 2000


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 12_000,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Fit the model on the full text of documents whose `toxic` value in `labels` is 0 or 1.

    At most `max_training_rows` labelled ids are sampled by seeded hash, up to half from each class, so
    that rare toxic examples are all used. The sample is sharded round-robin. Each task trains embeddings
    and a softmax layer on one shard, and the final model averages their logits. The result is
    deterministic regardless of cluster size or task retries.

    Null ids, null labels and ids with conflicting labels are ignored. Duplicate ids are resolved to the
    lexicographically smallest text, treating null as empty. If either class is missing, as with empty
    input, the returned model scores every text 0.5.
    """
    add_package_to_worker_path(docs.sparkSession)
    toxic = F.col("toxic").cast("double")
    sample_key = seeded_hash("doc_id", config.seed, "toxicity")
    mean_labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy(doc_id_as_long())
        .agg(F.avg(toxic).alias("label"))
        .join(docs.select(doc_id_as_long()).distinct(), "doc_id")
    )
    with ScratchSpace() as scratch:
        labelled_ids = scratch.store(mean_labels)
        negatives, positives = (
            labelled_ids.where(F.col("label") == label)
            .orderBy(sample_key, "doc_id")
            .limit(max_training_rows // 2)
            for label in (0, 1)
        )
        sample = scratch.store(negatives.union(positives))
        class_sizes = [size for _, size in sample.groupBy("label").count().collect()]
        if len(class_sizes) < 2:
            return SubwordClassifier.undecided()
        # Cap the shard count so that every shard gets enough minority-class examples.
        n_shards = math.ceil(
            min(sum(class_sizes), 4 * min(class_sizes)) / _EXAMPLES_PER_SHARD
        )
        shard_id = (
            F.row_number().over(
                Window.partitionBy("label").orderBy(sample_key, "doc_id")
            )
            % n_shards
        )
        shard_models = (
            docs.select(doc_id_as_long(), "text")
            .join(F.broadcast(sample.withColumn("shard", shard_id)), "doc_id")
            .groupBy("doc_id", "label", "shard")
            .agg(F.min(sanitized_text()).alias("text"))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda examples: _fit_shard(examples, config), "model binary, shard int"
            )
            .collect()
        )
    return SubwordClassifier.mean_of(
        [
            pickle.loads(row.model)
            for row in sorted(shard_models, key=lambda row: row.shard)
        ]
    )


def with_toxicity(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = 0.7,
    passage_words: int = 400,
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= `threshold`, else 0) and the `toxic_spans` that reach it.

    Each passage of `passage_words` consecutive words is scored, with a shorter text treated as one passage,
    and the document takes the maximum. Long texts are therefore scored in full, and clean passages cannot dilute
    a toxic one. Spans use the `spans` module's format, with word offsets. Classes are weighted equally in
    training, so the score is not calibrated to the prevalence of toxicity in the corpus.

    Null or empty texts get a bias-only score and no spans. Rows are scored independently of ids and duplicates,
    and empty input gives empty output. Other columns are preserved unless they share a name with an added one.
    """
    if passage_words < 1:
        raise ValueError(f"A passage needs at least one word, not {passage_words}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        passages = broadcast_model.value.passages(texts, passage_words)
        is_toxic = (passages.probabilities >= threshold) & (passages.stops > 0)
        spans = build_span_lists(
            passages.owners[is_toxic],
            passages.starts[is_toxic],
            passages.stops[is_toxic],
            len(texts),
        )
        scores = passages.highest()
        return {
            "score": scores,
            "predicted": (scores >= threshold).astype("int32"),
            "toxic_spans": spans,
        }

    return with_text_metrics(
        docs, score_batch, f"score double, predicted int, toxic_spans {SPAN_LIST_TYPE}"
    )


def _fit_shard(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    examples = examples.sort_by("doc_id")
    model = config.fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy().astype(int)
    )
    return pa.table({"model": [pickle.dumps(model)], "shard": examples["shard"][:1]})
