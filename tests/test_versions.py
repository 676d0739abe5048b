"""Versions of stored tables: changes show whole or not at all."""

import tempfile

import pytest
from pyspark.sql import functions as F

from passflow.model import STATUS, USER_ROLE
from passflow.sources.tables import Tables
from passflow.sources.versions import Version
from tests.conftest import tables_at


def roles(spark, *rows):
    return spark.createDataFrame(rows, USER_ROLE.schema)


def test_changes_show_when_published(spark):
    root = tempfile.mkdtemp(prefix="passflow-versions-")
    empty = Version.newest(spark, root)
    assert empty.number == 0 and empty.read(USER_ROLE).count() == 0
    first = empty.appended(USER_ROLE, roles(spark, (1, "A"))).appended(STATUS, spark.createDataFrame([(1, "X", "x")], STATUS.schema))
    assert Version.newest(spark, root).number == 0
    first.publish()
    second = Version.newest(spark, root).appended(USER_ROLE, roles(spark, (2, "B"))).replaced(STATUS, spark.createDataFrame([], STATUS.schema))
    seen = Version.newest(spark, root)
    assert (seen.number, seen.read(USER_ROLE).count(), seen.read(STATUS).count()) == (1, 1, 1)
    second.publish()
    seen = Version.newest(spark, root)
    assert (seen.number, seen.read(USER_ROLE).count(), seen.read(STATUS).count()) == (2, 2, 0)


def test_a_listing_cut_short_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="passflow-versions-")
    Version.newest(spark, root).appended(USER_ROLE, roles(spark, (1, "A"))).publish()
    failing = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("string").alias("path"))
    with pytest.raises(Exception, match="stopped"):
        failing.write.parquet(f"{root}/_versions/version=2/attempt=x")
    stopped = Version.newest(spark, root).appended(USER_ROLE, roles(spark, (1, "A")))
    assert Version.newest(spark, root).read(USER_ROLE).count() == 1
    assert stopped.publish().number == 2


def test_given_tables_grow_without_being_copied(spark):
    given = tables_at("sf0.001")
    root = tempfile.mkdtemp(prefix="passflow-versions-")
    version = Version.from_tables(spark, root, given, [USER_ROLE]).appended(USER_ROLE, roles(spark, (9, "New"))).publish()
    assert version.read(USER_ROLE).count() == Tables.at(spark, given).user_role.count() + 1
    assert [p.path for p in version.parts][0] == f"{given}/user_role.parquet"
    assert version.tables(Tables.at(spark, given)).user_role.where("role_id = 9").count() == 1


def test_parts_by_key(spark):
    root = tempfile.mkdtemp(prefix="passflow-versions-")
    version = Version(spark, root)
    paths = {}
    for key in ("a", "b", None):
        paths[key] = version.new_folder(USER_ROLE)
        roles(spark, (1, key)).write.parquet(paths[key])
    version = version.with_keys(USER_ROLE, [], paths).publish()
    assert version.keys(USER_ROLE) == {"a", "b", None} and version.read(USER_ROLE, ["a", None]).count() == 2
    assert version.with_keys(USER_ROLE, ["a", None], {"c": paths["a"]}).keys(USER_ROLE) == {"b", "c"}
