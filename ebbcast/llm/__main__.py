"""Command-line interface: run a corpus job on a directory of tables and save its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ebbcast.llm import jobs
from ebbcast.session import get_session
from ebbcast.sources.saved_table import Output


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ebbcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.add_argument("data_dir")
            subparser.add_argument(
                "--output", required=True, help="where the table 'result' is saved"
            )
            subparser.set_defaults(job=job)
    subparsers.choices["archive_pages"].add_argument(
        "--archives", required=True, help="a new folder for the archives"
    )
    for name in ("write_manifest", "update_manifest", "verify_documents"):
        subparsers.choices[name].add_argument(
            "--manifest", required=True, help="the folder of the manifest"
        )
    subparsers.choices["update_manifest"].add_argument(
        "--removed", help="a Parquet table of sources and ids to take out"
    )
    subparsers.choices["verify_documents"].add_argument(
        "--root", help="refuse a manifest that has any other root"
    )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = Output(get_session(), options.pop("output"))
    output.table("result").replace(job(output.spark, **options)).show()


if __name__ == "__main__":
    main()
