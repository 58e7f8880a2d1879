"""DuckDB reference SQL for the inventory queries."""

from plugcast.queries.common_sql import LISTED_CHARGERS, SERIES_KEY_SQL, TYPED_CHARGERS


def _series_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}"
        for c in SERIES_KEY_SQL.split(", ")
    )


def _list_difference_sql(ids: str, excluded_ids: str) -> str:
    return f"list_sort([x FOR x IN coalesce({ids}, []) IF NOT list_contains(coalesce({excluded_ids}, []), x)])"


INVENTORY_BUILD = f"""
WITH {TYPED_CHARGERS}
SELECT {SERIES_KEY_SQL}, count(*) AS chrgr_cnt, list_aggr(list_sort(list(chrgr_id)), 'string_agg') AS chrgr_list
FROM typed GROUP BY ALL
"""

INVENTORY_REFRESH = f"""
WITH {LISTED_CHARGERS}, fresh AS ({INVENTORY_BUILD})
SELECT * FROM fresh
UNION ALL
SELECT {SERIES_KEY_SQL}, chrgr_cnt, chrgr_list FROM latest
WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE {_series_join_condition("fresh", "latest")})
"""

INVENTORY_JSON_READ = """
WITH parsed AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS doc FROM inventory_files
),
judged AS (
    SELECT file_id, json_extract(doc, '$[*]') AS items,
           json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]')) AS readable
    FROM parsed
),
records AS (
    SELECT file_id, generate_subscripts(items, 1) AS place, readable, unnest(items) AS item
    FROM judged WHERE readable
    UNION ALL
    SELECT file_id, 0, false, NULL FROM judged WHERE NOT readable
)
SELECT file_id, place::INT AS record_no, readable, item ->> 'busi_id' AS busi_id,
       item ->> 'sta_id' AS sta_id, item ->> 'chrgr_typ' AS chrgr_typ,
       (item ->> 'chrgr_cnt')::BIGINT AS chrgr_cnt, item ->> 'chrgr_list' AS chrgr_list
FROM records
"""

INVENTORY_MEMBERS = f"""
WITH {LISTED_CHARGERS}
SELECT {SERIES_KEY_SQL}, chrgr_id, min(place)::INT AS list_position, count(*) AS times_listed,
       EXISTS (SELECT 1 FROM chargers c
               WHERE c.busi_id = p.busi_id AND c.sta_id = p.sta_id AND c.chrgr_id = p.chrgr_id) AS in_master
FROM pieces p GROUP BY {SERIES_KEY_SQL}, chrgr_id
"""

SERIES_CAPACITY = f"""
WITH counts AS (
    SELECT {SERIES_KEY_SQL}, list(chrgr_cnt ORDER BY entry_no) AS seen FROM station_inventory GROUP BY ALL
)
SELECT {SERIES_KEY_SQL}, len(seen) AS entries, seen[1] AS chrgr_cnt, coalesce(seen[1] >= 1, false) AS is_valid,
       CASE WHEN seen[1] >= 1 THEN 60 * seen[1]::DOUBLE END AS cap_minutes,
       CASE WHEN seen[1] >= 1 THEN 0::DOUBLE END AS floor_minutes,
       seen[1] IS DISTINCT FROM seen[-1] AS count_conflict
FROM counts
"""

INVENTORY_DRIFT = f"""
WITH {TYPED_CHARGERS}, {LISTED_CHARGERS},
kept AS (
    SELECT *, (SELECT list(chrgr_id) FROM listed
               WHERE chrgr_id != '' AND {_series_join_condition("listed", "latest")}) AS ids
    FROM latest
),
master AS (
    SELECT {SERIES_KEY_SQL}, count(*) AS chrgr_cnt, list_distinct(list(chrgr_id)) AS ids FROM typed GROUP BY ALL
),
compared AS (
    SELECT coalesce(k.busi_id, m.busi_id) AS busi_id, coalesce(k.sta_id, m.sta_id) AS sta_id,
           coalesce(k.chrgr_typ, m.chrgr_typ) AS chrgr_typ, k.entry_no,
           k.chrgr_cnt AS stored_cnt, m.chrgr_cnt AS master_cnt,
           {_list_difference_sql("m.ids", "k.ids")} AS added_ids, {_list_difference_sql("k.ids", "m.ids")} AS removed_ids
    FROM kept k FULL JOIN master m ON {_series_join_condition("k", "m")}
)
SELECT {SERIES_KEY_SQL},
       CASE WHEN entry_no IS NULL THEN 'new'
            WHEN master_cnt IS NULL THEN 'gone'
            WHEN stored_cnt = master_cnt AND added_ids = [] AND removed_ids = [] THEN 'same'
            ELSE 'changed' END AS status,
       stored_cnt, master_cnt, added_ids, removed_ids
FROM compared
"""
