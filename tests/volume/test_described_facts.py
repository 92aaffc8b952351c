"""Shuffle tests for joining facts to their dimensions."""

from tillhouse.plans.loads import _denormalize_facts


def test_calendar_columns_are_not_shuffled_with_the_facts(loaded, capsys):
    _denormalize_facts(loaded).explain("formatted")

    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
    assert shuffles and not [node for node in shuffles if "weekday" in node]


def test_regions_are_not_shuffled_with_the_facts(loaded, capsys):
    _denormalize_facts(loaded).explain("formatted")

    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
    assert shuffles and not [node for node in shuffles if "region" in node]
