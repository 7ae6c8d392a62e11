"""Run a corpus job on a folder of tables, and write its result as Parquet."""

import argparse

from quayside.llm import queries
from quayside.session import build_session

JOBS = (
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.exact_dedup,
    queries.near_dedup,
    queries.simhash_dedup,
    queries.url_filter,
    queries.language_id,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.token_alignment,
    queries.conversation_trie,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="quayside.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument("data_dir", help="the folder with the corpus tables")
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args()
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
