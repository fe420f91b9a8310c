"""Parse the command line, open the inputs and the warehouse, and run one command."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from inspect import Parameter, signature

from pyspark.sql import SparkSession

import brandloom
from brandloom.cli import options
from brandloom.cli.commands import COMMANDS
from brandloom.session import job_session
from brandloom.sources.inputs import Inputs
from brandloom.sources.outputs import OWN_INPUTS
from brandloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

_METASTORE_OPTIONS = ("input_database", "input_table", "register_in")


def _add_options(add_argument: Callable, option_specs: Mapping[str, dict]) -> None:
    for name, settings in option_specs.items():
        if settings.get("default"):
            settings = settings | {"help": f"{settings['help']} (default: %(default)s)"}
        add_argument(f"--{name.replace('_', '-')}", **settings)


def _get_command_options(function: Callable) -> dict[str, dict]:
    """Build a command's argparse options from its parameters and their defaults."""
    command_options = {}
    for name, parameter in signature(function).parameters.items():
        if name not in ("inputs", "warehouse"):
            is_required = parameter.default is Parameter.empty
            overrides = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            command_options[name] = options.OPTIONS[name] | overrides
    return command_options


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="brandloom", description=brandloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _add_options(
            subparser.add_argument,
            _get_command_options(function) | options.WAREHOUSE_OPTIONS,
        )
        if "inputs" in signature(function).parameters:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            _add_options(source_group.add_argument, options.INPUT_SOURCES)
            _add_options(subparser.add_argument, options.INPUT_OPTIONS)
    return parser


def _open_inputs(args: Namespace, warehouse: Warehouse) -> Inputs:
    spark = warehouse.spark
    if args.input_folder is not None:
        inputs = Inputs.from_folder(spark, args.input_folder, args.input_format)
    else:
        inputs = Inputs.from_database(spark, args.input_database)
    metastore_inputs = {
        name: spark.read.table(table) for name, table in args.input_table or ()
    }
    warehouse_inputs = {
        name: warehouse[OWN_INPUTS[name]].read() for name in args.own_input or ()
    }
    return inputs.replacing(**metastore_inputs, **warehouse_inputs)


def _run(spark: SparkSession, args: Namespace) -> None:
    function = COMMANDS[args.command]
    warehouse = Warehouse(spark, args.warehouse)
    parameters, values = signature(function).parameters, vars(args) | {
        "warehouse": warehouse
    }
    if "inputs" in parameters:
        values["inputs"] = _open_inputs(args, warehouse)
    function(**{name: values[name] for name in parameters})
    if args.register_in is not None:
        warehouse.register_tables(args.register_in)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 on failure and 2 on a usage error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(brandloom.__name__).setLevel(logging.INFO)
    try:
        with job_session(
            hive=any(vars(args).get(name) for name in _METASTORE_OPTIONS)
        ) as spark:
            _run(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
