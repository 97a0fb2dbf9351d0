"""DuckDB SQL stating what several queries return, used to test them.

``BRONZE`` re-derives bronze rows from the raw tables: the history plus every
landed line that is a complete JSON object whose integers fit 32 bits, whose
``timestamp`` is zoned ISO-8601 text and whose ``users`` is an array of
objects. Each query's SQL is its own ``.sql`` file in ``sql/``, using the
common table expressions defined here.
"""

from __future__ import annotations

from pathlib import Path

_INT_FIELDS = ["source_port", "destination_port", "bytes", "packets"]
_TEXT_FIELDS = [
    "source_ip", "destination_ip", "protocol", "action", "duration", "rule_name", "rule_id",
    "policy_name", "firewall_name", "direction", "application", "user", "location",
    "threat_level", "threat_description",
]
_EVENT_ORDER = [
    "timestamp", "source_ip", "destination_ip", "source_port", "destination_port", "protocol", "action",
    "bytes", "packets", "duration", "rule_name", "rule_id", "policy_name", "firewall_name", "direction",
    "application", "user", "location", "threat_level", "threat_description", "users",
]
_USERS_TYPE = '[{"user_id":"VARCHAR","name":"VARCHAR","email":"VARCHAR","role":"VARCHAR","department":"VARCHAR"}]'
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def _int_ok(f: str) -> str:
    t = f"json_type(jv, '$.{f}')"
    return (
        f"(coalesce({t}, 'NULL') = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') "
        f"AND try_cast(json_extract_string(jv, '$.{f}') AS INTEGER) IS NOT NULL))"
    )


_GOOD = " AND ".join(
    [
        "jv IS NOT NULL",
        "json_type(jv) = 'OBJECT'",
        "starts_with(trim(value), '{')",
        "ends_with(trim(value), '}')",
        *[_int_ok(f) for f in _INT_FIELDS],
        "(coalesce(json_type(jv, '$.timestamp'), 'NULL') = 'NULL' OR (json_type(jv, '$.timestamp') = 'VARCHAR'"
        f" AND regexp_matches(json_extract_string(jv, '$.timestamp'), '{_ISO}')"
        " AND try_cast(json_extract_string(jv, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL))",
        "(coalesce(json_type(jv, '$.users'), 'NULL') = 'NULL' OR (json_type(jv, '$.users') = 'ARRAY'"
        " AND coalesce(list_bool_and(list_transform(json_extract(jv, '$.users[*]'),"
        " lambda u: coalesce(json_type(u), 'NULL') IN ('OBJECT', 'NULL'))), true)))",
    ]
)

_LANDED_FIELDS = ",\n    ".join(
    ["CAST(json_extract_string(jv, '$.timestamp') AS TIMESTAMPTZ) AS \"timestamp\""]
    + [f"json_extract_string(jv, '$.{f}') AS \"{f}\"" for f in _TEXT_FIELDS]
    + [f"CAST(json_extract_string(jv, '$.{f}') AS INTEGER) AS \"{f}\"" for f in _INT_FIELDS]
    + [f"from_json(json_extract(jv, '$.users'), '{_USERS_TYPE}') AS users"]
)

_COLS = ", ".join(f'"{c}"' for c in _EVENT_ORDER)

_STREAM_USERS_TYPE = (
    '[{"city":"VARCHAR","department":"VARCHAR","email":"VARCHAR","location":"VARCHAR",'
    '"name":"VARCHAR","role":"VARCHAR","user_id":"VARCHAR"}]'
)
_STREAM_FIELDS = ",\n    ".join(
    ["try_cast(json_extract_string(jv, '$.timestamp') AS TIMESTAMPTZ) AS \"timestamp\""]
    + [
        f"try_cast(json_extract_string(jv, '$.{f}') AS BIGINT) AS \"{f}\""
        if f in _INT_FIELDS
        else f"json_extract_string(jv, '$.{f}') AS \"{f}\""
        for f in _EVENT_ORDER[1:-1]
    ]
    + [f"from_json(json_extract(jv, '$.users'), '{_STREAM_USERS_TYPE}') AS users",
       "json_extract_string(jv, '$.sensor_build') AS sensor_build"]
)
_PARTS = (
    "strftime(\"timestamp\" AT TIME ZONE 'UTC', '%m%d%Y') AS partition_date, "
    "strftime(\"timestamp\" AT TIME ZONE 'UTC', '%H') AS partition_hour"
)
_DATE_OK = "regexp_matches(partition_date, '^[0-9]{8}$') AND try_strptime(partition_date, '%m%d%Y') IS NOT NULL"


def _silver_chain(src: str, sfx: str) -> str:
    """Flattened rows, rule results, silver and enriched rows over ``src``."""
    return f"""
flat{sfx} AS (
  SELECT u.user_id, u.name, u.email, u.role, u.department, b.* EXCLUDE (users),
         CASE WHEN regexp_matches(b.partition_date, '^[0-9]{{{{8}}}}$')
              THEN CAST(try_strptime(b.partition_date, '%m%d%Y') AS DATE) END AS parsed_date
  FROM {src} b, unnest(b.users) AS t(u)
),
flat_checked{sfx} AS (
  SELECT *, parsed_date IS NOT NULL AS date_ok,
         coalesce(source_port > 0 AND source_port <= 9999999999, false) AS port_ok
  FROM flat{sfx}
),
silver{sfx} AS (
  SELECT * EXCLUDE (date_ok, port_ok) FROM flat_checked{sfx} WHERE date_ok AND port_ok
),
enriched{sfx} AS (
  SELECT s.*, d.firewall_vendor, d.firewall_vendor_version, d.last_updated_date, d.do_not_use_after_date
  FROM silver{sfx} s LEFT JOIN current_devices d ON s.firewall_name = d.firewall_name
)""".replace("{{8}}", "{8}")


# Common table expressions: landing lines marked good or bad, landed events,
# bronze (history plus landed events) with partition columns, the silver
# chain over it (and over the rows an incremental second load reads), and
# the streaming chain over lines inferred from the JSON itself.
BRONZE = f"""
landing_marked AS (
  SELECT file_name, line_no, landed_at, value, jv, coalesce({_GOOD}, false) AS is_good
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM fw_landing)
),
landed AS (
  SELECT file_name, line_no, landed_at, {_LANDED_FIELDS}
  FROM (SELECT file_name, line_no, landed_at, CASE WHEN is_good THEN jv END AS jv FROM landing_marked WHERE is_good)
),
history_b AS (SELECT {_COLS}, {_PARTS} FROM fw_events),
landed_b AS (SELECT {_COLS}, {_PARTS} FROM landed),
bronze AS (SELECT * FROM history_b UNION ALL SELECT * FROM landed_b),
bronze_incr AS (
  SELECT * FROM history_b
  UNION ALL
  SELECT * FROM landed_b WHERE "timestamp" > (SELECT max("timestamp") FROM fw_events)
),
current_devices AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, rank() OVER (PARTITION BY firewall_name ORDER BY last_updated_date DESC NULLS LAST) AS r
    FROM fw_devices) WHERE r = 1
),{_silver_chain("bronze", "")},{_silver_chain("bronze_incr", "_incr")},
hourly AS (
  SELECT location, partition_date, partition_hour, count(*) AS threat_description
  FROM enriched WHERE threat_description = 'Suspicious Activity Detected'
  GROUP BY ALL
),
stream_bronze AS (
  SELECT *, {_PARTS} FROM (
    SELECT {_STREAM_FIELDS}
    FROM (SELECT jv FROM landing_marked WHERE json_type(jv) = 'OBJECT'))
),
stream_flat AS (
  SELECT b.*, u.user_id AS user_id, u.name AS user_name, u.email AS user_email, u.role AS user_role,
         u.department AS user_department, u.city AS user_city, u.location AS user_location,
         coalesce({_DATE_OK}, false) AS date_ok,
         coalesce(b.source_port > 0 AND b.source_port <= 9999999999, false) AS port_ok
  FROM stream_bronze b, unnest(CASE WHEN len(b.users) > 0 THEN b.users ELSE [NULL] END) AS t(u)
),
stream_silver AS (SELECT * EXCLUDE (date_ok, port_ok) FROM stream_flat WHERE date_ok AND port_ok),
stream_enriched AS (
  SELECT s.*, d.firewall_vendor, d.firewall_vendor_version
  FROM stream_silver s LEFT JOIN current_devices d ON s.firewall_name = d.firewall_name
),
stream_gold AS (
  SELECT location, partition_date, partition_hour, CAST(count(threat_description) AS BIGINT) AS threat_description
  FROM stream_enriched GROUP BY ALL
)"""

# Common table expressions of the frame-tagging job: sampling plan, sampled
# keys, top-5 labels, flags, detections, dominant colours and their names.
FRAMES = """
plan AS (
  SELECT video_id, frames, target, frames // target AS step FROM (
    SELECT video_id, frames, greatest(1, CAST(floor(frames * 5 / 100) AS BIGINT)) AS target FROM (
      SELECT video_id, CAST(count(DISTINCT frame_idx) AS BIGINT) AS frames FROM video_frames GROUP BY video_id))
),
sampled_keys AS (
  SELECT DISTINCT f.video_id, f.frame_idx FROM video_frames f JOIN plan p USING (video_id) WHERE f.frame_idx % p.step = 0
),
scored AS (SELECT DISTINCT video_id, frame_idx, scores FROM frame_scores WHERE scores IS NOT NULL),
class_scores AS (
  SELECT video_id, frame_idx, CAST(generate_subscripts(scores, 1) - 1 AS INTEGER) AS class_id, unnest(scores) AS score FROM scored
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, frame_idx
    ORDER BY CASE WHEN score IS NULL THEN 2 WHEN isnan(score) THEN 0 ELSE 1 END, score DESC, class_id) AS rank
  FROM class_scores
),
top5 AS (
  SELECT r.video_id, r.frame_idx, CAST(r.rank AS INTEGER) AS rank, r.class_id, l.label, r.score
  FROM ranked r LEFT JOIN class_labels l USING (class_id) WHERE r.rank <= 5
),
flags AS (
  SELECT s.video_id, s.frame_idx,
         coalesce(bool_or(t.label = 'person'), false) AS person_detected,
         coalesce(bool_or(t.label = 'ice_cream'), false) AS ice_cream_detected
  FROM scored s LEFT JOIN top5 t USING (video_id, frame_idx) GROUP BY ALL
),
detections AS (
  SELECT k.video_id, k.frame_idx, f.person_detected, f.ice_cream_detected
  FROM sampled_keys k LEFT JOIN flags f USING (video_id, frame_idx)
),
dominant AS (
  SELECT DISTINCT video_id, frame_idx,
         CAST(list_sum(list_filter(pixels, lambda x, i: i % 3 = 0)) // (height * width) AS INTEGER) AS r,
         CAST(list_sum(list_filter(pixels, lambda x, i: i % 3 = 2)) // (height * width) AS INTEGER) AS g,
         CAST(list_sum(list_filter(pixels, lambda x, i: i % 3 = 1)) // (height * width) AS INTEGER) AS b
  FROM video_frames
  WHERE pixels IS NOT NULL AND len(pixels) = height * width * 3 AND height * width > 0
),
named AS (
  SELECT video_id, frame_idx, r, g, b, color_name FROM (
    SELECT d.*, p.name AS color_name, row_number() OVER (PARTITION BY d.video_id, d.frame_idx
      ORDER BY (d.r - p.r) * (d.r - p.r) + (d.g - p.g) * (d.g - p.g) + (d.b - p.b) * (d.b - p.b), p.ordinal DESC) AS rn
    FROM dominant d, color_palette p) WHERE rn = 1
),
coloured AS (
  SELECT d.*, CASE WHEN d.ice_cream_detected THEN n.color_name END AS color_name
  FROM detections d LEFT JOIN named n USING (video_id, frame_idx)
)"""

_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    out = {}
    for path in sorted(_DIR.glob("*.sql")):
        body = path.read_text()
        for marker, ctes in (("-- uses: bronze", BRONZE), ("-- uses: frames", FRAMES)):
            if marker in body:
                lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
                query = "\n".join(lines).strip()
                if query.upper().startswith("WITH "):
                    body = f"WITH {ctes},\n{query[5:]}"
                else:
                    body = f"WITH {ctes}\n{query}"
        out[path.stem] = body
    return out


# Query name -> DuckDB SQL over the input tables registered as views.
ORACLE_SQL = _load()
