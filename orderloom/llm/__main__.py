"""Command-line entry point for the corpus jobs: ``python -m orderloom.llm --help``."""

from collections.abc import Sequence

from orderloom.cli import build_parser, execute
from orderloom.llm import plans

COMMANDS = (
    plans.page_texts,
    plans.url_verdicts,
    plans.repetition_verdicts,
    plans.toxicity_scores,
    plans.secret_findings,
    plans.exact_duplicate_groups,
    plans.near_duplicate_groups,
    plans.piece_encodings,
    plans.packed_pieces,
    plans.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print or save its result."""
    execute(
        build_parser(
            "orderloom.llm",
            "Prepare text corpora for training language models.",
            COMMANDS,
        ),
        argv,
    )


if __name__ == "__main__":
    main()
