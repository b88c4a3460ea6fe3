"""Run a corpus job on a directory of tables: ``python -m topicloom.llm JOB TABLES OUT``."""

import argparse
import inspect

from topicloom.llm import queries
from topicloom.session import build_session
from topicloom.workspace import save, scratch_scope

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="topicloom.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("out_dir", help="a new folder for the rows, as Parquet")
    args = parser.parse_args(argv)
    with scratch_scope():
        print(
            f"{save(JOBS[args.job](build_session(), args.data_dir), args.out_dir).count()} rows"
        )


if __name__ == "__main__":
    main()
