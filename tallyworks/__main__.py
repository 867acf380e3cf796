"""Run a job from the command line: ``python -m tallyworks JOB DATA_DIR [NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from tallyworks.errors import TallyError
from tallyworks.plans.catalog import get_jobs
from tallyworks.session import build_session


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable] | None = None,
    purpose: str = "Clean, store, audit and model election results on Spark.",
) -> int:
    """Run the job named in ``argv`` and return the exit code.

    Jobs are looked up in ``offered``, which defaults to the job catalog.
    """
    offered = offered or get_jobs()
    parser = _build_parser(offered, purpose)
    args = parser.parse_intermixed_args(argv)
    job = offered[args.job]
    settings = dict(args.settings)
    try:
        inspect.signature(job).bind(None, args.data_dir, **settings)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args.data_dir, **settings)
    except TallyError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
    return 0


def _build_parser(
    offered: Mapping[str, Callable], purpose: str
) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in offered.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyworks",
        description=purpose,
        epilog="jobs:\n" + "\n".join(summaries).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=offered, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_setting,
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as output_dir=/data/out or years=[2020]",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless it is configured already"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    sys.exit(main())
