"""Reference SQL (DuckDB dialect) for decoding and routing the change topic.

These common table expressions state the decoding rules declaratively, over
tables registered as views under their own names.  The SQL of individual
reports builds on them; tests compare each Spark job with its SQL.
"""

from __future__ import annotations

from tidemark.schemas import MAX_EVENT_MS, MIN_EVENT_MS


def _image_sql(slot: str) -> str:
    p = f"$.{slot}"
    return (
        f"CASE WHEN json_type(j, '{p}') = 'OBJECT' THEN struct_pack("
        f"user_id := CASE WHEN json_type(j, '{p}.user_id') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(j, '{p}.user_id') AS BIGINT) END, "
        f"name := CASE WHEN json_type(j, '{p}.name') = 'VARCHAR' THEN json_extract_string(j, '{p}.name') END, "
        f"email := CASE WHEN json_type(j, '{p}.email') = 'VARCHAR' THEN json_extract_string(j, '{p}.email') END, "
        f"country_code := CASE WHEN json_type(j, '{p}.country_code') = 'VARCHAR' "
        f"THEN json_extract_string(j, '{p}.country_code') END) END"
    )


def decode_sql(source: str, value: str = "value") -> str:
    """SELECT decoding `value` of `source` (a relation with all its columns).

    DuckDB's `json_valid` accepts a trailing comma before a closing bracket,
    which strict JSON forbids; the pattern check rejects that case too.
    """
    return f"""
    SELECT s.* EXCLUDE (j, k),
      CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
      {_image_sql('before')} AS "before",
      {_image_sql('after')} AS "after",
      CASE WHEN json_type(j, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(j, '$.timestamp_ms') AS BIGINT) END AS timestamp_ms,
      j IS NULL AS is_malformed
    FROM (
      SELECT t.*, k,
             CASE WHEN k = 'OBJECT' THEN t.{value} END AS j
      FROM (SELECT *, CASE WHEN json_valid({value}) AND NOT regexp_matches({value}, ',\\s*[}}\\]]')
                           THEN json_type({value}) END AS k FROM {source}) t
    ) s
    """


REASON_SQL = f"""
  CASE WHEN is_malformed THEN 'malformed'
       WHEN op IS NULL THEN 'missing_op'
       WHEN op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
       WHEN timestamp_ms IS NULL THEN 'missing_ts'
       WHEN timestamp_ms NOT BETWEEN {MIN_EVENT_MS} AND {MAX_EVENT_MS} THEN 'ts_out_of_range'
       WHEN (CASE WHEN op = 'd' THEN "before" ELSE "after" END) IS NULL
         OR (CASE WHEN op = 'd' THEN "before".user_id ELSE "after".user_id END) IS NULL THEN 'missing_key'
  END"""

# Distinct messages of the topic (copies share an offset), decoded and routed.
TOPIC_ROUTED_CTE = f"""
  distinct_messages AS (
    SELECT * FROM cdc_messages QUALIFY row_number() OVER (PARTITION BY msg_offset) = 1
  ),
  decoded AS ({decode_sql('distinct_messages')}),
  routed AS (SELECT *, {REASON_SQL} AS reason FROM decoded),
  valid_events AS (
    SELECT msg_offset, msg_key, partition_id, arrived_at, op, timestamp_ms, "before", "after",
           CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image,
           CASE WHEN op = 'd' THEN "before".user_id ELSE "after".user_id END AS user_id,
           CASE WHEN op = 'd' THEN "before".name ELSE "after".name END AS name,
           CASE WHEN op = 'd' THEN "before".email ELSE "after".email END AS email,
           CASE WHEN op = 'd' THEN "before".country_code ELSE "after".country_code END AS country_code,
           op = 'd' AS is_deleted
    FROM routed WHERE reason IS NULL
  )"""


def instant_sql(ms: str) -> str:
    """Epoch milliseconds as a UTC TIMESTAMPTZ."""
    return f"timezone('UTC', make_timestamp(({ms}) * 1000))"


def email_domain_sql(email: str) -> str:
    return f"substr({email}, strpos({email}, '@') + 1)"


def corporate_sql(domain: str) -> str:
    return f"coalesce({domain} IN ('contoso.com', 'autodesk.com', 'company.com'), false)"


def enriched_sql(source: str) -> str:
    """Nine target columns from a relation with user_id, name, email, country_code, is_deleted, timestamp_ms."""
    return f"""
    SELECT l.user_id, l.name, l.email, {email_domain_sql('l.email')} AS email_domain, l.country_code,
           d.country_name, {corporate_sql(email_domain_sql('l.email'))} AS is_corporate, l.is_deleted,
           {instant_sql('l.timestamp_ms')} AS updated_at
    FROM {source} l LEFT JOIN country_dim d ON l.country_code = d.country_code"""


# Each user's newest valid topic event, and its enriched target row.
TOPIC_LATEST_CTE = TOPIC_ROUTED_CTE + """,
  latest AS (
    SELECT * FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) = 1
  ),
  enriched AS (""" + enriched_sql("latest") + ")"


# Elements of exported JSON array files, one row per element with its position.
EVENT_FILE_ELEMENTS_CTE = """
  parsed_files AS (
    SELECT file_path, CASE WHEN json_valid(body) AND NOT regexp_matches(body, ',\\\\s*[}\\\\]]')
                            AND json_type(body) = 'ARRAY' THEN body END AS j
    FROM event_files),
  file_elements AS (
    SELECT file_path, CAST(p.pos - 1 AS INTEGER) AS position, p.elem AS value
    FROM parsed_files, LATERAL (SELECT unnest(json_extract(j, '$[*]')) AS elem,
                                       generate_subscripts(json_extract(j, '$[*]'), 1) AS pos) p
    WHERE j IS NOT NULL)"""
