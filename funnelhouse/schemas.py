"""Spark DDL schemas for the raw inputs and cleaned tables."""

RAW_ENROLMENTS = """
    businesskey bigint, nome string, email string, celular string, cpf string, dsmarca string,
    idmarca string, dsmodalidade string, periodocaptacao string, uf string, municipio string,
    datainscricao string
"""

RAW_LEADS = "nome string, email string, celular string, dt_lead timestamp_ltz"

WEB_EXPORT = """
    table_suffix string, event_date string, event_timestamp bigint, event_name string,
    user_pseudo_id string, user_id string,
    traffic_source struct<source: string, medium: string, name: string>,
    event_params array<struct<
        key: string,
        value: struct<string_value: string, int_value: bigint, float_value: double, double_value: double>>>
"""

AD_SPEND = "ad_id bigint, spend_date date, source string, medium string, campaign string, cost double, currency string"

ERASURE_REQUESTS = (
    "request_id bigint, email string, celular string, requested_at timestamp_ltz"
)

REJECTED_EVENTS = f"{WEB_EXPORT}, reason string"

ENROLMENTS = """
    business_key string, complete_name string, name_clean string, first_name string, last_name string,
    email_normalized string, email_is_valid boolean, phone_raw string, phone_digits string,
    phone_e164 string, email_hash string, phone_hash string, cpf_hash string, brand_name string,
    idmarca string, dsmodalidade string, periodocaptacao string, uf string, municipio string,
    inscricao_ts timestamp_ltz, inscricao_dt date
"""

LEADS = """
    lead_sk string, complete_name string, name_clean string, first_name string, last_name string,
    email_raw string, email_normalized string, email_is_valid boolean, email_hash string,
    phone_raw string, phone_digits string, phone_e164 string, phone_hash string,
    dt_lead timestamp_ltz, dt_lead_dt date
"""

EVENTS = """
    event_date date, event_ts timestamp_ltz, event_name string, user_pseudo_id string, user_id string,
    source string, medium string, campaign string, utm_source string, utm_medium string,
    utm_campaign string, transaction_id string, value double, currency string
"""

CHANNEL_FUNNEL = """
    event_dt date, channel string, sessions bigint, users bigint, purchasers bigint, orders bigint,
    conv_rate_users double, conv_rate_sessions double
"""
