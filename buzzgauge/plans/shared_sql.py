"""Shared SQL expressions and CTEs for the DuckDB queries. All timestamps are naive UTC."""

import re


def json_string(path: str) -> str:
    """Return SQL that extracts the string at `path` in the JSON column `doc`, or null if missing or not a string."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def json_string_array(path: str) -> str:
    """Return SQL that extracts the string array at `path`."""
    element_sql = "CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END"
    array_sql = f"[{element_sql} FOR item IN json_extract(doc, '$.{path}[*]')]"
    return f"CASE WHEN json_type(doc, '$.{path}') = 'ARRAY' THEN {array_sql} END"


def json_bigint(path: str) -> str:
    """Return SQL that extracts the 64-bit integer at `path`."""
    return f"CASE WHEN json_type(doc, '$.{path}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"


def json_double(path: str) -> str:
    """Return SQL that extracts the number at `path` as a double."""
    is_number = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (doc ->> '$.{path}')::DOUBLE END"


def json_timestamp(path: str) -> str:
    """Return SQL that parses the ISO 8601 timestamp at `path`, which must end in `Z` or a UTC offset."""
    iso_string_sql = (
        rf"nullif(regexp_extract({json_string(path)}, '^.*T.*(Z|[+-][\d:]+)$'), '')"
    )
    return f"make_timestamp(epoch_us(try_cast({iso_string_sql} AS TIMESTAMPTZ)))"


def stddev_sql(counts: str) -> str:
    """Return SQL for the sample standard deviation of an integer list, from exact sums; 0 for fewer than two values."""
    size = f"len({counts})"
    sum_of_squares = f"list_sum([x::HUGEINT * x FOR x IN {counts}])"
    variance_numerator = (
        f"{size} * {sum_of_squares} - list_sum({counts}) * list_sum({counts})"
    )
    return f"CASE WHEN {size} > 1 THEN sqrt(({variance_numerator}) / ({size} * ({size} - 1))) ELSE 0 END"


def rolling_stats_sql(daily_counts_table: str) -> str:
    """Return SQL that computes rolling baselines from a table with one count per date and word."""
    return f"""
        SELECT date, words, list_avg(week) / 96 AS avg_mentions, {stddev_sql("week")} / 96 AS std_mentions
        FROM (
            SELECT *, list(total_mentions) OVER (PARTITION BY words ORDER BY date ROWS 6 PRECEDING) AS week
            FROM {daily_counts_table}
        )
    """


def clean_words_sql(text_col: str) -> str:
    """Return SQL that tokenizes `text_col` into lowercase words, removing surrounding punctuation, URLs and handles."""
    return rf"""list_filter([
        regexp_replace(piece, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')
        FOR piece IN string_split_regex(lower(nfc_normalize({text_col})), '[\pZ\x09-\x0d\x85]')
        IF NOT regexp_matches(piece, '^(@|https?://)')
    ], lambda word: word <> '')"""


IS_OUTLIER_SQL = "coalesce(total_mentions >= avg_mentions + 2.5 * std_mentions AND avg_mentions >= 1, false)"

_DERIVED_POST_COLUMNS = """
    CASE WHEN time_stamp BETWEEN 0 AND 2147483647 THEN make_timestamp(floor(time_stamp)::BIGINT * 1000000) END
        AS event_time,
    event_time::DATE AS date,
    time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTES AS window_end,
    try_cast(comment_count::HUGEINT + digg_count + share_count AS BIGINT) AS engagement,
    list_distinct(string_split(text, ' ')) AS post_words
"""

# Converts a Python literal to JSON token by token. Any other input produces invalid JSON.
_LITERAL_AS_JSON = r"""
    array_to_string(list_transform(
        regexp_extract_all(body, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|[^'"\w]+|.$$),
        lambda token: CASE
            WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN to_json(coalesce(array_to_string(list_transform(
                regexp_extract_all(token[2:-2], $$(?s)\\x\w{2}|\\u\w{4}|\\U\w{8}|\\.|[^\\]+$$),
                lambda piece: CASE
                    WHEN piece[1] <> '\' THEN piece
                    WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
                    WHEN piece[2] IN ('\', '''', '"') THEN piece[2]
                    ELSE coalesce(MAP {'n': chr(10), 'r': chr(13), 't': chr(9)}[piece[2]], piece) END
            ), ''), ''))::VARCHAR
            WHEN token IN ('true', 'false', 'null', 'nan', 'inf') THEN 'a name'
            ELSE coalesce(MAP {'True': 'true', 'False': 'false', 'None': 'null'}[token], token) END
    ), '')
"""


def _keyed_messages_sql(topic: str) -> str:
    return f"""(
        SELECT msg_partition, msg_offset, try(decode(msg_key)) AS word, try(decode(value)) AS body,
            CASE WHEN json_valid(body) THEN body END AS doc
        FROM {topic}
    )"""


# Listed in dependency order: each CTE may only reference earlier ones.
_SHARED_CTES = {
    "archived": f"""
        SELECT *, {_DERIVED_POST_COLUMNS} FROM (
            SELECT ingest_date, value, value.itemInfos.id, value.itemInfos.text, value.time_stamp,
                value.authorInfos.userId AS user_id, value.musicInfos.musicId AS music_id,
                value.musicInfos.authorName AS musician_name, value.itemInfos.commentCount AS comment_count,
                value.itemInfos.diggCount AS digg_count, value.itemInfos.shareCount AS share_count,
                value.challengeInfoList AS challenges, [c.challengeId FOR c IN challenges] AS challenge_ids,
                coalesce(list_aggregate([c.challengeName FOR c IN challenges], 'string_agg', ''), '') AS challenge_name
            FROM post_archive
        )""",
    "archived_words": "SELECT *, unnest(post_words) AS words FROM archived",
    "archived_mentions": "FROM archived_words WHERE id IS NOT NULL AND date IS NOT NULL",
    "archived_challenges": "SELECT *, unnest(list_distinct(challenge_ids)) AS challenge_id FROM archived",
    "archived_counts": """
        SELECT words, window_start, window_end, date, count(*) AS total_mentions FROM archived_mentions GROUP BY ALL""",
    "stored_days": """
        SELECT date, words, sum(total_mentions)::BIGINT AS total_mentions
        FROM word_counts WHERE date IS NOT NULL GROUP BY ALL""",
    "calendar_days": """
        SELECT date, words, coalesce(total_mentions, 0) AS total_mentions
        FROM (
            SELECT words,
                unnest(generate_series(first, (SELECT max(date) FROM stored_days), INTERVAL 1 DAY))::DATE AS date
            FROM (SELECT words, min(date) AS first FROM stored_days GROUP BY ALL)
        ) LEFT JOIN stored_days USING (date, words)""",
    "all_days": """
        SELECT date, words, sum(total_mentions)::BIGINT AS total_mentions
        FROM (FROM stored_days UNION ALL SELECT date, words, count(id) FROM archived_words GROUP BY ALL)
        WHERE date IS NOT NULL GROUP BY ALL""",
    "newest_baselines": """
        SELECT DISTINCT ON (words) words, date AS stats_date, avg_mentions, std_mentions
        FROM word_stats ORDER BY date DESC NULLS LAST, avg_mentions DESC, std_mentions DESC""",
    "oldest_baselines": """
        SELECT DISTINCT ON (words) words, date AS stats_date, avg_mentions, std_mentions
        FROM word_stats ORDER BY date NULLS FIRST, avg_mentions DESC, std_mentions DESC""",
    "archived_outliers": f"FROM archived_counts JOIN newest_baselines USING (words) WHERE {IS_OUTLIER_SQL}",
    "keywords": "SELECT DISTINCT keyword FROM keyword_subscriptions WHERE keyword IS NOT NULL",
    "checked_messages": f"""
        SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, value,
            CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                 WHEN body IS NULL THEN 'not_utf8'
                 WHEN NOT json_valid(respelled) THEN 'unparsable'
                 WHEN json_type(respelled) <> 'OBJECT' THEN 'not_object' END AS reason,
            CASE WHEN reason IS NULL THEN respelled END AS doc
        FROM (
            SELECT *, CASE WHEN json_valid(body) THEN body ELSE {_LITERAL_AS_JSON} END AS respelled
            FROM (SELECT *, try(decode(value)) AS body FROM post_messages)
        )""",
    "streamed": f"""
        SELECT *, {_DERIVED_POST_COLUMNS} FROM (
            SELECT msg_partition, msg_offset, msg_time, msg_time::DATE AS ingest_date, doc,
                {json_string("itemInfos.id")} AS id, {json_string("itemInfos.text")} AS text,
                {json_string("authorInfos.userId")} AS user_id, {json_double("time_stamp")} AS time_stamp,
                {json_bigint("itemInfos.commentCount")} AS comment_count,
                {json_bigint("itemInfos.diggCount")} AS digg_count,
                {json_bigint("itemInfos.shareCount")} AS share_count,
                [c ->> '$' FOR c IN json_extract(doc, '$.challengeInfoList[*].challengeId') IF json_type(c) = 'VARCHAR']
                    AS challenge_ids
            FROM checked_messages WHERE reason IS NULL
        )""",
    "streamed_arrivals": """
        SELECT *, max(event_time) OVER (
            ORDER BY msg_time, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
        FROM streamed WHERE date IS NOT NULL""",
    "streamed_words": "SELECT *, unnest(post_words) AS words FROM streamed WHERE date IS NOT NULL",
    "streamed_mentions": "FROM streamed_words WHERE id IS NOT NULL",
    "streamed_counts": """
        SELECT words, window_start, window_end,
            coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS ids, count(id) AS total_mentions
        FROM streamed_words GROUP BY ALL""",
    "decoded_counts": f"""
        SELECT msg_partition, msg_offset, word, {json_timestamp("window.start")} AS window_start,
            {json_timestamp("window.end")} AS window_end, {json_string_array("ids")} AS ids,
            {json_bigint("TotalMentions")} AS total_mentions
        FROM {_keyed_messages_sql("count_messages")}""",
    "usable_counts": "FROM decoded_counts WHERE COLUMNS(* EXCLUDE ids) IS NOT NULL",
    "current_counts": """
        SELECT *, count(*) OVER (PARTITION BY word, window_end) AS versions FROM usable_counts
        QUALIFY row_number() OVER (PARTITION BY word, window_end ORDER BY msg_offset DESC, msg_partition DESC) = 1""",
    "decoded_stats": f"""
        SELECT msg_partition, msg_offset, word, {json_timestamp("latest_endtime")} AS latest_endtime,
            {json_double("avg_mentions")} AS avg_mentions, {json_double("std_mentions")} AS std_mentions
        FROM {_keyed_messages_sql("stats_messages")}""",
}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that `statement` references, directly or transitively."""
    ctes: list[str] = []
    for name, body in reversed(_SHARED_CTES.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in [statement, *ctes]):
            ctes.insert(0, f"{name} AS ({body})")
    return f"WITH {', '.join(ctes)} FROM ({statement})" if ctes else statement
