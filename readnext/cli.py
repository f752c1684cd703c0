"""Command-line interface: ``python -m readnext PLAN DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from readnext.plans.catalog import all_plans
from readnext.session import build_session
from readnext.sources.tables import overwrite_table
from readnext.stores.new_site import create_site


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan, and show its result or save it as a table."""
    plans = {"create_site": create_site, **all_plans()}
    parser = argparse.ArgumentParser(
        prog="readnext", description="Build and evaluate article recommendations."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        _add_options(
            subparsers.add_parser(
                name, help=description.partition("\n")[0], description=description
            ),
            plan,
        )

    options = vars(parser.parse_args(argv))
    plan = plans[options.pop("plan")]
    master = options.pop("master")
    destination = options.pop("save")
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = plan(build_session(master), **options)
    if destination:
        overwrite_table(result, destination)
    else:
        result.show(30)


def _add_options(parser: argparse.ArgumentParser, plan: Callable) -> None:
    """Add a CLI argument for each plan parameter. Parameters with a default become options of the default's type."""
    parser.add_argument("data_dir", help="folder of the site's Parquet tables")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--save",
        metavar="TABLE",
        help="write the result here instead of showing its first rows",
    )
    for name, parameter in list(inspect.signature(plan).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="+",
                type=type(default[0]),
                default=default,
                help="default: %(default)s",
            )
        elif default is None:
            parser.add_argument(flag)
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
