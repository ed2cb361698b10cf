"""Find names at edit distance 1 without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casemill.runtime import repartition_by_key


def one_edit_groups(
    rows: DataFrame, name: str, member: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``members`` arrays whose distinct names are all one edit apart from each other.

    An edit inserts, deletes or substitutes one character. Any two such names that match on the
    ``within`` columns share an array, and each is represented by the SQL expression ``member``.

    The blocking key is the prefix and suffix around a gap of zero or one characters, so a group
    has at most one name per character of the alphabet, plus one. The key is shuffled as a 128-bit
    hash, which keeps shuffle size linear rather than quadratic in name length.
    """
    blocking_key = ", ".join(
        [*within, f"left({name}, gap)", f"substr({name}, gap + covered + 1)"]
    )
    return (
        repartition_by_key(rows, name)
        .selectExpr(name, *within, f"{member} AS member")
        .selectExpr("*", f"explode(sequence(0, 2 * length({name}))) AS slot")
        .selectExpr("*", "CAST(slot DIV 2 AS int) AS gap", "slot % 2 AS covered")
        .groupBy(*[expr(f"xxhash64({seed}, {blocking_key})") for seed in (1, 2)])
        .agg(expr("collect_list(member) AS members"))
        .filter("size(members) > 1")
        .select("members")
    )
