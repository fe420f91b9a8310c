"""Argparse option definitions for the CLI commands."""

import re
from argparse import ArgumentTypeError
from datetime import date

from brandloom.cli.commands import TRAINING_METHODS
from brandloom.functions.days import parse_date
from brandloom.plans.daily_batch import STAGE_NAMES
from brandloom.plans.loads import DAILY_LOADS, MODES
from brandloom.queries.listing import QUERIES
from brandloom.sources.inputs import INPUT_COLUMNS
from brandloom.sources.outputs import OWN_INPUTS, SNAPSHOTS
from brandloom.streaming.jobs import COUNTING_STREAMS


def _parse_date_arg(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_positive_int(text: str) -> int:
    if not re.fullmatch(r"[1-9]\d*", text):
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parse_input_table(text: str) -> tuple[str, str]:
    name, _, table = text.partition("=")
    if name not in INPUT_COLUMNS or not table:
        raise ArgumentTypeError(
            f"{text!r} is not INPUT=TABLE for one of {list(INPUT_COLUMNS)}"
        )
    return name, table


def _date_option(help_text: str) -> dict:
    return {"type": _parse_date_arg, "metavar": "yyyy-MM-dd", "help": help_text}


# A command that reads inputs requires exactly one of these.
INPUT_SOURCES = {
    "input_folder": {
        "help": "folder of the inputs, each stored as NAME.parquet or NAME.orc"
    },
    "input_database": {"help": "metastore database of the inputs"},
}

INPUT_OPTIONS = {
    "input_format": {
        "choices": ("parquet", "orc"),
        "default": "parquet",
        "help": "file format in the input folder",
    },
    "input_table": {
        "type": _parse_input_table,
        "action": "append",
        "metavar": "INPUT=TABLE",
        "help": "read one input from a metastore table of any name; can be repeated",
    },
    "own_input": {
        "choices": OWN_INPUTS,
        "action": "append",
        "help": "take this input from the warehouse, where another job made it; can be repeated",
    },
}

WAREHOUSE_OPTIONS = {
    "warehouse": {
        "required": True,
        "metavar": "FOLDER",
        "help": "folder of the output tables",
    },
    "register_in": {
        "metavar": "DATABASE",
        "help": "afterwards, enter the job's tables in this metastore database",
    },
}

OPTIONS = {
    "target_date": _date_option("the day to work on, or the last of several"),
    "start_date": _date_option("the first of several days"),
    "model_date": _date_option("use the model that was trained for this target date"),
    "stop_after": {
        "choices": STAGE_NAMES,
        "help": "leave the later stages to the next start",
    },
    "afresh": {"action": "store_true", "help": "run even the stages that are finished"},
    "kind": {"choices": DAILY_LOADS, "help": "what to count per day"},
    "mode": {
        "choices": MODES,
        "help": "all days from the start date on, or only the target date",
    },
    "output_table": {"help": "the table's name in the warehouse, if not the usual one"},
    "method": {"choices": TRAINING_METHODS, "help": "which model to train and keep"},
    "epochs": {"type": _parse_positive_int, "help": "passes over the train set"},
    "learning_rate": {"type": float, "help": "AdaGrad's step size"},
    "l2_weight": {"type": float, "help": "penalty on the size of the parameters"},
    "factors": {"type": _parse_positive_int, "help": "latent factors per feature"},
    "examples_per_shard": {
        "type": _parse_positive_int,
        "help": "the most examples that one task trains on",
    },
    "best_epoch": {
        "action": "store_true",
        "help": "keep the epoch with the best validate AUC",
    },
    "continue_from": _date_option("start from the model of this target date"),
    "refreshed": {
        "action": "store_true",
        "help": "use the running features as they are",
    },
    "customer_table": {"help": "name of the table of running customer features"},
    "brand_table": {"help": "name of the table of running brand features"},
    "idle_seconds": {
        "type": _parse_positive_int,
        "help": "a longer wait for the next event isn't dwell",
    },
    "seed": {"type": int, "help": "the same seed and data give the same result"},
    "by_day": {
        "action": "store_true",
        "help": "split dated labels in order of time, with the backfilled features of their day",
    },
    "with_profiles": {
        "action": "store_true",
        "help": "use the model with long-term attributes",
    },
    "min_visitors": {
        "type": _parse_positive_int,
        "help": "visitors that admit a brand (default: 1000, or 1%% of the customers if fewer)",
    },
    "min_brands": {
        "type": _parse_positive_int,
        "help": "visited brands that admit a customer",
    },
    "files": {"metavar": "FOLDER", "help": "folder of the files to read"},
    "stream": {"choices": COUNTING_STREAMS, "help": "the table to keep current"},
    "interval": {
        "help": "such as '10 minutes'; without it, take what has arrived and stop"
    },
    "batch_bytes": {
        "type": _parse_positive_int,
        "help": "work off a backlog in batches of this size",
    },
    "table": {"choices": SNAPSHOTS, "help": "the running table"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "data_dir": {
        "metavar": "FOLDER",
        "help": "folder of the inputs, each stored as NAME.parquet",
    },
}
