import shlex

import pytest

from ferrybook import Response
from ferrybook.__main__ import main
from ferrybook.sources.dataset import SCHEMAS
from ferrybook.warehouse import Warehouse
from tests.support import FakeListing

DRY_RUN_ARGS = "--run-id 1 --outcomes {db}.result --transport ferrybook.plans.dry_run"
KEYED_TARGET_ARGS = "--target {db}.result --key id"
FETCH_ARGS = "--runs {src}.runs --transport tests.test_commands"
LISTING_ARGS = "--resource things --fields 'id int, seen timestamp_ntz' --transport tests.test_commands:ONE_THING"
ONE_THING = FakeListing(
    [{"id": 1, "seen": "2024-01-01T00:00:00"}], now="2024-01-02T00:00:00"
)

# Maps command lines to the schema that the `result` table must be created with beforehand, if any.
TABLE_WRITING_COMMANDS = {
    "plan-nonpayment --database {src} --plan {db}.plan --min-failures 3"
    f" && deliver-plan --plan {{db}}.plan {DRY_RUN_ARGS}:billing_system": None,
    "bill-run --schedules {src}.bill_runs --invoices {src}.invoices --actions {db}.result": None,
    f"sync-files --location {{tmp}} --prefix in {KEYED_TARGET_ARGS} --profile quote": "id int, name string",
    f"sync-files --location {{tmp}} --prefix in {KEYED_TARGET_ARGS} --gather && settle {KEYED_TARGET_ARGS}": "id int, name string",
    "copy --table {db}.result --location {tmp} --prefix in --delimiter , --csv": "id int, name string",
    f"sync-resource --pages {{src}}.api_pages --resource prospects {KEYED_TARGET_ARGS} --fields id user --links user": (
        "id bigint, owner int"
    ),
    "lay-out --source {src}.contacts --target {db}.result --key contact_id": None,
    f"fetch-resource --resource things {FETCH_ARGS}:one_prospect {KEYED_TARGET_ARGS} --fields id": "id bigint",
    f"fetch-billing --query 'select Id from Thing' {FETCH_ARGS}:one_soap_record {KEYED_TARGET_ARGS} --fields Id": "id bigint",
    f"sync-billing --pages {{src}}.api_pages --endpoint subscription_soap --xml {KEYED_TARGET_ARGS} --fields Id": "id bigint",
    "refresh-hosts --pages {src}.webinar_pages --kind webinars --target {db}.result --fields 'id bigint'": None,
    "replay-days --updates {src}.contact_updates --target {db}.result"
    " --first-day 2024-01-01 --last-day 2024-12-31": None,
    f"publish-contacts --sql {{tmp}}/q.sql --keys contact_id {DRY_RUN_ARGS}:marketing_service": None,
    "publish-objects --sql {tmp}/q.sql --object-name Lead --id-field email --keys contact_id --bulk"
    f" {DRY_RUN_ARGS}:crm": None,
    f"query-service --sql {{tmp}}/service.sql {LISTING_ARGS} --filterable id --target {{db}}.result": None,
    f"extract-slices {LISTING_ARGS} --time-field seen --landing {{db}}.landed --target {{db}}.result": None,
    f"stream-history {LISTING_ARGS} --arrival seen {KEYED_TARGET_ARGS} --checkpoint {{tmp}}/position": None,
    "load-batches --source {src}.contacts --target {db}.result --keys contact_id --batch-column signup_date": (
        "contact_id bigint"
    ),
    "score-in-query --sql {tmp}/scoring.sql --scorer ferrybook.plans.scoring.rules:lead_points"
    " --results 'contact_id int, score int' --target {db}.result": None,
    "mail-reports --sql {tmp}/lines.sql --key run_id --order line --labels Line --recipients {src}.readers"
    f" --subject s --text t --folder {{tmp}}/mail {DRY_RUN_ARGS}:mail_server": None,
    "snapshot --table {src}.bill_runs --history {db}.result --name n --created-at 2024-01-01 --tags a=b"
    " && expire-snapshots --history {db}.result --source other --snapshot-type manual"
    " --start 2024-01-01 --end 2025-01-01": None,
}


def one_prospect(request):
    return Response(200, '{"data": [{"id": 1}]}')


def one_soap_record(request):
    return Response(
        200, "<result><done>true</done><records><Id>1</Id></records></result>"
    )


@pytest.fixture(scope="module")
def source(spark, data_root):
    warehouse = Warehouse.scratch(spark)
    for name in SCHEMAS:
        location = data_root / "sf0.001" / f"{name}.parquet"
        spark.sql(
            f"CREATE VIEW {warehouse.table(name).name} AS SELECT * FROM parquet.`{location}`"
        )
    spark.sql(f"CREATE VIEW {warehouse.database}.runs AS SELECT 1L AS run_id")
    spark.sql(
        f"CREATE VIEW {warehouse.database}.readers (run_id, name, to, cc, bcc) AS VALUES (1, 'r', 'a@b', '', '')"
    )
    return warehouse.database


@pytest.fixture
def run(source, warehouse, tmp_path):
    (tmp_path / "in.csv").write_text("id,name\n1,it's\n")
    (tmp_path / "service.sql").write_text("SELECT id FROM service WHERE id > 0")
    (tmp_path / "scoring.sql").write_text(
        "SELECT * FROM score(TABLE(VALUES (1, 2, 3, 4)))"
    )
    (tmp_path / "lines.sql").write_text("SELECT 1 AS run_id, 'text' AS line")
    (tmp_path / "q.sql").write_text(
        f"SELECT contact_id, email FROM {source}.contacts ORDER BY contact_id"
    )

    def run_commands(commands):
        for command in commands.format(
            src=source, db=warehouse.database, tmp=tmp_path
        ).split(" && "):
            main(shlex.split(command))

    return run_commands


@pytest.mark.parametrize(
    "lines", TABLE_WRITING_COMMANDS, ids=lambda lines: lines.split()[0]
)
def test_command_populates_target_table(run, warehouse, lines):
    if schema := TABLE_WRITING_COMMANDS[lines]:
        warehouse.table("result").create(schema)
    run(lines)
    assert not warehouse.table("result").read().isEmpty()


def test_unloaded_report_can_be_assembled(run, tmp_path):
    run("unload --sql {tmp}/q.sql --key {tmp}/out/people --labels Id Email")
    run(
        "assemble-reports --location {tmp}/out --destination {tmp}/mail --extension txt --part-folders"
    )
    header, *body = (tmp_path / "mail" / "people.txt").read_text().splitlines()
    assert header == "Id|Email" and len(body) > 100 and body == sorted(body)


def test_described_objects_are_exported_without_a_field_list(run, tmp_path):
    run(
        "export-objects --pages {src}.api_pages --destination {tmp}/out --format-name csv"
    )
    assert list(tmp_path.glob("out/Opportunity/*.csv"))


def test_sync_processes_only_specified_runs(run, warehouse):
    target = warehouse.table("result").create("id bigint")
    run(
        f"sync-resource --pages {{src}}.api_pages --resource prospects {KEYED_TARGET_ARGS} --fields id --runs -7"
    )
    assert target.read().isEmpty()


def test_runs_query_by_name(run, data_root, capsys):
    run(f"query --name billing.receivables_aging --data {data_root}/sf0.001")
    assert "over 90" in capsys.readouterr().out
