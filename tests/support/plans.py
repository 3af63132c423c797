"""Helpers for inspecting shuffles, broadcasts and skew, which are visible even on small inputs."""

import re


def get_initial_plan(df):
    """Return the physical plan chosen before execution, printed from the root to the scans."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Return the final physical plan of an executed DataFrame, which shows reused exchanges."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_group_size(df, *keys):
    """Return the row count of the largest group when grouping by ``keys``."""
    return max(n for *_, n in df.groupBy(*keys).count().collect())


def get_broadcast_join_keys(df):
    """Return the join key column names of the broadcast hash joins in the initial plan."""
    join_key_lists = re.findall(r"BroadcastHashJoin \[(.*?)\]", get_initial_plan(df))
    return {name for keys in join_key_lists for name in re.findall(r"(\w+)#\d+", keys)}


def spy_on(monkeypatch, module, function_name):
    """Patch a function and return a list that records (positional args, result) for each call."""
    original = getattr(module, function_name)
    calls = []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((args, result))
        return result

    monkeypatch.setattr(module, function_name, wrapper)
    return calls
