"""Schema definitions for the landed tables."""

# Keys identifying a host's snapshot or poll, and a time series, respectively.
SNAPSHOT_KEY = ("host", "clock")
SERIES_KEY = ("host", "item_key")

# A sample normally populates one of these two columns.
VALUE_COLUMNS = ("value_num", "value_text")

TABLE_SCHEMAS = {
    "session_snapshots": """
        host string, clock bigint, pid bigint, datid bigint, datname string, leader_pid bigint,
        usesysid string, usename string, application_name string, client_addr string,
        client_hostname string, client_port int, backend_start timestamp, xact_start timestamp,
        query_start timestamp, state_change timestamp, wait_event_type string, wait_event string,
        state string, backend_xid string, backend_xmin string, query string, backend_type string
    """,
    "lock_snapshots": """
        host string, clock bigint, pid bigint, granted boolean, locktype string, mode string,
        database bigint, relation bigint, page int, tuple int, virtualxid string,
        transactionid bigint, classid bigint, objid bigint, objsubid int
    """,
    "statement_stats": """
        host string, clock bigint, queryid bigint, dbid bigint, userid bigint, query string,
        calls bigint, rows bigint, total_exec_time double, min_exec_time double,
        mean_exec_time double, max_exec_time double
    """,
    "disk_lines": "host string, clock bigint, device string, line string",
    "node_polls": """
        host string, clock bigint, status_json string, cluster_json string, config_json string,
        probes array<struct<host: string, port: int, port_open: boolean>>, in_recovery boolean,
        error string
    """,
    "agent_samples": """
        seq bigint, host string, item_key string, clock bigint, received bigint, value_num double,
        value_text string
    """,
    "item_history": "seq bigint, itemid bigint, clock bigint, value_num double, value_text string",
    "monitored_hosts": "hostid bigint, name string, ip string, metadata string",
    "metric_items": """
        itemid bigint, hostid bigint, name string, item_key string, value_type string,
        master_key string, history_seconds bigint, keep_trends boolean, value_map string,
        steps array<struct<type: string, parameter: string>>,
        tags array<struct<tag: string, value: string>>, applications array<string>
    """,
    "template_exports": "export_id bigint, file_name string, xml_text string",
    "log_lines": "host string, file string, line_no bigint, line string",
    "cluster_events": """
        event_id bigint, scope string, host string, clock bigint, action string, role string,
        succeeded boolean
    """,
}
