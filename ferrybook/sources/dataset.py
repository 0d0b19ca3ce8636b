"""Schemas and reader for the standard tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ferrybook.session import configure

_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, body string"

SCHEMAS = {
    "billing_accounts": """
        account_id bigint, account_number string, account_name string, customer_type string,
        credit_balance decimal(18,2), default_payment_method_id bigint, email_to string, email_cc string,
        email_bcc string, created_date date""",
    "payment_methods": """
        payment_method_id bigint, account_id bigint, method_type string, status string,
        consecutive_failures int, last_transaction_at string""",
    "subscriptions": """
        subscription_id bigint, account_id bigint, status string, plan_name string,
        monthly_amount decimal(18,2), contract_effective_date date, updated_at timestamp_ntz""",
    "bill_runs": """
        bill_run_id bigint, triggered_at timestamp_ntz, time_zone string, run_day int, run_keyword string,
        invoice_date date, target_date date, account_id bigint, batch string, bill_cycle_day string,
        charge_type_to_exclude string, auto_email boolean, auto_post boolean, auto_renewal boolean,
        no_email_for_zero_amount_invoice boolean, status string""",
    "invoices": """
        invoice_id bigint, account_id bigint, invoice_number string, status string, amount decimal(18,2),
        balance decimal(18,2), invoice_date date, due_date date, bill_run_id bigint, memo string,
        updated_at timestamp_ntz""",
    "cancellation_invoices": """
        invoice_id bigint, subscription_id bigint, invoice_number string, status string, balance decimal(18,2),
        credit_change decimal(18,2)""",
    "notifications": """
        notification_id bigint, account_id bigint, event_name string, to_email string,
        sent_at timestamp_ntz, landed_at timestamp_ntz, failed boolean, error_text string""",
    "contacts": """
        contact_id bigint, email string, external_id__c string, full_name string, phone string,
        account__r string, notes string, booking_key string, signup_date date, last_seen timestamp_ntz,
        logins int, messages_sent int, reply_ratio double, converted boolean, updated_at timestamp_ntz""",
    "contact_updates": """
        update_id bigint, contact_id bigint, email string, external_id__c string, full_name string,
        phone string, account__r string, expires_in bigint, updated_at timestamp_ntz,
        landed_at timestamp_ntz""",
    "prospect_changes": """
        change_id bigint, prospect_id bigint, updated_at timestamp_ntz, name string, title string, email string,
        opted_out boolean""",
    "landed_files": "object_key string, modified_at timestamp_ntz, file_text string",
    "api_pages": f"""
        page_id bigint, run_id bigint, endpoint string, request_key string, page_token string, {_RESPONSE_SCHEMA}""",
    "webinar_pages": f"""
        page_id bigint, run_id bigint, endpoint string, request_key string, session_key string,
        page_number int, {_RESPONSE_SCHEMA}""",
    "survey_pages": f"""
        page_id bigint, run_id bigint, endpoint string, survey_id bigint, page_number int, {_RESPONSE_SCHEMA}""",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the standard tables from a directory using their declared schemas, e.g. ``dataset["invoices"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return configure(self.spark).read.schema(SCHEMAS[name]).parquet(self.path(name))

    def expose(self, *names: str) -> None:
        """Register tables as temporary views so stored SQL can query them by name."""
        for name in names:
            self[name].createOrReplaceTempView(name)
