import pytest

from ferrybook.sources.stored_sql import ScriptError, StoredQuery, run_script
from tests.support import row_multiset, collect_rows

# Synthetic SQL injection attempt used to verify parameter binding.
SQL_INJECTION_PAYLOAD = "x'; DROP TABLE t; -- :other"


@pytest.mark.parametrize(
    "parameters",
    [
        {"name": SQL_INJECTION_PAYLOAD},
        f'{{"name": "{SQL_INJECTION_PAYLOAD}", "unused": null}}',
        repr({"name": SQL_INJECTION_PAYLOAD}),
    ],
)
def test_parameters_are_bound_not_interpolated(spark, tmp_path, parameters):
    path = tmp_path / "query.sql"
    path.write_text("SELECT :name, 'é:name'", encoding="utf-8")
    for location in (path, path.as_uri()):
        assert collect_rows(
            StoredQuery(location, parameters).run(spark)
        ) == row_multiset((SQL_INJECTION_PAYLOAD, "é:name"))


@pytest.mark.parametrize(
    "ending", ["", ";", "; -- done", "\n-- done;", ";\n/* done */\n"]
)
def test_script_trailing_semicolon_is_optional(spark, warehouse, tmp_path, ending):
    table = warehouse.table("t").create("text string")
    path = tmp_path / "script.sql"
    path.write_text(f"INSERT INTO IDENTIFIER(:t) VALUES ('a; -- b'){ending}")
    run_script(spark, path, "Fill", {"t": table.name})
    assert collect_rows(table.read()) == row_multiset(("a; -- b",))


def test_failed_statement_aborts_script_and_raises(spark, warehouse, tmp_path):
    table = warehouse.table("t").create("n int")
    path = tmp_path / "script.sql"
    path.write_text(
        f"INSERT INTO {table.name} VALUES (1); DROP TABLE nowhere; INSERT INTO {table.name} VALUES (2);"
    )
    with pytest.raises(ScriptError, match="Nightly stopped.*nowhere"):
        run_script(spark, path, "Nightly")
    assert collect_rows(table.read()) == row_multiset((1,))
