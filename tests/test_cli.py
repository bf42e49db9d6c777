"""Test the CLI end to end, from raw reviews to scored requests."""

import inspect

import pytest

from reelmood.cli import build_parser, main
from reelmood.commands import COMMANDS
from reelmood.sources.tables import StoredTable
from tests.support import tuples


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_parameter_has_cli_option(command):
    _, *parameters = inspect.signature(command).parameters.values()
    required_args = [
        f"--{p.name.replace('_', '-')}=1" for p in parameters if p.default is p.empty
    ]
    options = build_parser().parse_args(
        [command.__name__.replace("_", "-"), *required_args]
    )
    assert set(vars(options)) == {
        "command",
        *(parameter.name for parameter in parameters),
    }


def test_commands_share_persisted_state(spark, tiny_dir, tmp_path, capsys):
    data_arg = f"--data={tiny_dir}"
    features_arg = f"--features={tmp_path}/features"
    registry_arg = f"--registry={tmp_path}/registry"
    score_args = [
        "score-requests",
        data_arg,
        registry_arg,
        f"--location={tmp_path}/scores",
    ]

    assert (
        main(["build-features", data_arg, features_arg, "--table=features_from_cli"])
        == 0
    )
    assert main(["train", features_arg, registry_arg, "--run-id=first"]) == 0
    assert main(["register", registry_arg]) == 0
    assert main(score_args) == 1
    assert (
        "no version of 'review_polarity' is in stage 'Production'"
        in capsys.readouterr().err
    )
    assert main([*score_args, "--selector=1"]) == 0
    assert main(["set-stage", registry_arg, "--stage=Production", "--version=1"]) == 0
    assert main(["smoke-check", registry_arg]) == 0
    assert main(score_args) == 0
    predictions = StoredTable(spark, f"{tmp_path}/scores/predictions").read()
    assert set(tuples(predictions, "model_version")) == {(1,)}


def test_smoke_check_fails_on_invalid_staged_model(spark, awkward_dir, tmp_path):
    assert (
        main(["import-registry", f"--data={awkward_dir}", f"--registry={tmp_path}"])
        == 0
    )
    assert main(["smoke-check", f"--registry={tmp_path}"]) == 1


def test_query_command_writes_named_query_result(spark, tiny_dir, tmp_path):
    data_arg = f"--data={tiny_dir}"
    assert (
        main(
            ["query", "--name=review_preview", data_arg, f"--output={tmp_path}/preview"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 11
    assert main(["query", "--name=nonesuch", data_arg]) == 1
