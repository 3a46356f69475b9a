"""Command-line entry point for the corpus jobs: `python -m tillhouse.llm <job> <source> [options]`."""

from tillhouse.cli import main
from tillhouse.llm import queries

JOB_GROUPS = {
    "Describing documents": (
        queries.predicted_languages,
        queries.quality_verdicts,
        queries.license_findings,
        queries.document_fingerprints,
        queries.toxicity_scores,
    ),
    "Describing the corpus": (queries.top_phrases, queries.filter_interactions),
    "Finding repeats": (
        queries.deduplicated_lines,
        queries.deduplicated_passages,
        queries.similar_document_groups,
    ),
    "Preparing training data": (
        queries.source_mix,
        queries.stored_token_digests,
        queries.packed_pieces,
    ),
}

if __name__ == "__main__":
    main(groups=JOB_GROUPS)
