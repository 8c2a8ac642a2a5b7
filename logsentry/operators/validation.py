"""Validate raw hits for data quality errors that would prevent detection."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, exists, when

from logsentry.functions.numbers import decode_hex, parse_count
from logsentry.functions.text import has_value
from logsentry.functions.times import parse_date_and_time, parse_instant
from logsentry.operators.windows_tables import HEX_ID_KEYS
from logsentry.sources.channels import DATABASE, SECURITY, WEB
from logsentry.sources.schemas import FILEBEAT


def validation_errors(shipper: str) -> Column:
    """Return an array of failed check names for a raw hit from `shipper`; empty if it is valid."""
    source = col("_source")
    checks = {"bad_timestamp": parse_instant(source["@timestamp"]).isNull()}
    if shipper == FILEBEAT:
        checks["no_message"] = DATABASE.matches(source) & source["message"].isNull()
    else:
        checks.update(_payload_checks(source))
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def _payload_checks(source: Column) -> dict[str, Column]:
    payload = source["event_data"]
    has_web_payload = WEB.matches(source) & payload.isNotNull()

    def is_invalid_count(key: str) -> Column:
        return payload[key].isNotNull() & parse_count(payload[key]).isNull()

    hex_ids = array(*(payload[key] for key in HEX_ID_KEYS))
    has_invalid_id = exists(
        hex_ids, lambda hex_id: has_value(hex_id) & decode_hex(hex_id).isNull()
    )
    return {
        "no_payload": WEB.matches(source) & payload.isNull(),
        "no_user_agent": has_web_payload & payload["csUser-Agent"].isNull(),
        "bad_server_time": has_web_payload
        & parse_date_and_time(payload["date"], payload["time"]).isNull(),
        "bad_bytes": has_web_payload
        & (is_invalid_count("cs-bytes") | is_invalid_count("sc-bytes")),
        "bad_hex_id": SECURITY.matches(source) & has_invalid_id,
    }
