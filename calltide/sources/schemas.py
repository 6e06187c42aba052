"""Schemas for the contact centre's tables and file exports."""

# The ten call fields as (name in file exports, column name, data type).
CALL_FIELDS = (
    ("CallId", "call_id", "bigint"),
    ("MemberNumber", "member_number", "string"),
    ("AgentId", "agent_id", "bigint"),
    ("Theme", "theme", "string"),
    ("AppTag", "app_tag", "string"),
    ("Summary", "summary", "string"),
    ("FCR", "fcr", "int"),
    ("NPS", "nps", "int"),
    ("NCR", "ncr", "int"),
    ("DatetimeStamp", "datetime_stamp", "timestamp_ntz"),
)
EXPORT_NAMES = tuple(export_name for export_name, _, _ in CALL_FIELDS)
CALL_COLUMNS = tuple(column for _, column, _ in CALL_FIELDS)
# Non-key columns that a correction overwrites.
CALL_ATTRIBUTES = (*CALL_COLUMNS[1:], "channel", "lang")

CALL_DDL = ", ".join(f"{column} {data_type}" for _, column, data_type in CALL_FIELDS)

SCHEMAS = {
    "calls": f"{CALL_DDL}, channel string, lang string, loaded_at timestamp_ntz",
    "incident_calls": CALL_DDL,
    "call_updates": (
        f"update_id bigint, {CALL_DDL}, channel string, lang string,"
        " updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "landing_lines": "file_name string, line_no int, payload string, landed_at timestamp_ntz",
    "surveys": (
        "response_id bigint, call_id bigint, fcr int, nps int, ncr int, remark string,"
        " submitted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "call_turns": (
        "call_id bigint, turn_no int, agent_id bigint, speaker string, utterance string,"
        " spoken_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "sentiment_signals": (
        "call_id bigint, seq_no int, agent_id bigint, tone string, confidence double,"
        " signal_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "agents": "agent_id bigint, agent_name string, team string, site_region string",
    "incidents": "incident_id bigint, title string, keywords array<string>, began_at timestamp_ntz",
    "model_versions": "model_version bigint, stage string, artifact string, notes string, registered_at timestamp_ntz",
    "model_weights": "artifact string, token string, weight int",
    "detector_nodes": "tree_no int, node_no int, feature string, split_at double, fill_value double, node_rows int",
}

# The arrival timestamp column of each feed.
ARRIVAL_TIME_COLUMNS = {
    "calls": "loaded_at",
    "call_updates": "received_at",
    "landing_lines": "landed_at",
    "surveys": "received_at",
    "call_turns": "received_at",
    "sentiment_signals": "received_at",
}

# Deduplication keys for the feeds with at-least-once delivery.
DEDUP_KEYS = {
    "call_updates": ("update_id",),
    "surveys": ("response_id",),
    "call_turns": ("call_id", "turn_no"),
    "sentiment_signals": ("call_id", "seq_no"),
}
