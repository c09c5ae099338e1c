"""Command-line interface: ``python -m skyledger.llm <plan> <data folder> <output folder>``."""

import argparse
from collections.abc import Sequence

from skyledger.llm import plans
from skyledger.session import build_session

_PLANS = (
    plans.url_verdicts,
    plans.archived_pages,
    plans.predicted_languages,
    plans.rule_verdicts,
    plans.quality_scores,
    plans.texts_without_boilerplate,
    plans.near_duplicates,
    plans.nearest_embeddings,
    plans.source_mix,
    plans.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus plan and write its full result as Parquet."""
    plans_by_name = {plan.__name__: plan for plan in _PLANS}
    parser = argparse.ArgumentParser(
        prog="skyledger.llm",
        epilog="\n".join(
            f"{name}\n    {plan.__doc__}" for name, plan in plans_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "plan", choices=plans_by_name, metavar="plan", help="one of the plans below"
    )
    parser.add_argument("data", help="the data folder")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    plans_by_name[args.plan](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
