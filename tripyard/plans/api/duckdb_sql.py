"""DuckDB reference queries for the API loads, excluding generated IDs and load timestamps."""

from tripyard.duckdb_sql import json_of_type, json_value, parse_timestamp

_FEEDS_CTE = f"""
    pages AS (
        SELECT feed_id, page_no, CASE WHEN http_status < 400
            THEN json_extract({json_of_type("body", "ARRAY")}, '$[*]') END AS items
        FROM trip_pages WHERE page_no >= 1),
    readable AS (
        SELECT * FROM pages
        WHERE len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)),
    unbroken AS (
        SELECT * FROM readable WHERE len(items) > 0
        QUALIFY page_no = row_number() OVER (PARTITION BY feed_id ORDER BY page_no)),
    stops AS (
        SELECT feed_id, count(page_no) + 1 AS stop_page
        FROM (SELECT DISTINCT feed_id FROM trip_pages) LEFT JOIN unbroken USING (feed_id)
        GROUP BY feed_id),
    feeds AS (
        SELECT stops.*, if(items IS NULL, 'failed', 'completed') AS status
        FROM stops LEFT JOIN readable ON readable.feed_id = stops.feed_id AND page_no = stop_page),
    records AS (
        SELECT feed_id, page_no, CAST(generate_subscripts(items, 1) - 1 AS INT) AS position,
            unnest(items) AS item
        FROM unbroken JOIN feeds USING (feed_id) WHERE status = 'completed')"""

FEED_TRIPS = f"""
    WITH {_FEEDS_CTE}
    SELECT feed_id, page_no, position,
        {json_value("item", "$.VendorID", "integer")} AS vendor_id,
        {parse_timestamp(json_value("item", "$.tpep_pickup_datetime", "string"))} AS tpep_pickup_datetime,
        {parse_timestamp(json_value("item", "$.tpep_dropoff_datetime", "string"))}
            AS tpep_dropoff_datetime,
        {json_value("item", "$.passenger_count", "integer")} AS passenger_count,
        {json_value("item", "$.trip_distance", "float")} AS trip_distance,
        {json_value("item", "$.PULocationID", "integer")} AS pu_location_id,
        {json_value("item", "$.DOLocationID", "integer")} AS do_location_id,
        {json_value("item", "$.payment_type", "integer")} AS payment_type,
        {json_value("item", "$.fare_amount", "float")} AS fare_amount,
        {json_value("item", "$.tip_amount", "float")} AS tip_amount,
        {json_value("item", "$.total_amount", "float")} AS total_amount,
        {json_value("item", "$.Airport_fee", "float")} AS airport_fee
    FROM records"""

FEED_HISTORY = f"""
    WITH {_FEEDS_CTE},
    introductions AS (
        SELECT min(feed_id) AS feed_id
        FROM (SELECT feed_id, unnest(json_keys(item)) AS name FROM records) GROUP BY name),
    counted AS (
        SELECT feed_id, status, stop_page,
            (SELECT count(*) FROM records WHERE feed_id = feeds.feed_id) AS row_count,
            (SELECT count(*) FROM introductions WHERE feed_id = feeds.feed_id) AS new_fields
        FROM feeds)
    SELECT *, count(*) FILTER (new_fields > 0) OVER (ORDER BY feed_id) AS schema_version
    FROM counted"""


def _unnest_json_array(
    document: str, path: str, index_alias: str, element_alias: str
) -> str:
    """Return SQL that unnests the JSON array at `path` into index and element columns."""
    items = f"json_extract({document}, '{path}[*]')"
    position = f"CAST(generate_subscripts({items}, 1) - 1 AS INT)"
    return f"{position} AS {index_alias}, unnest({items}) AS {element_alias}"


_BOOKS_CTE = f"""
    documents AS (
        SELECT search_id, page_offset, {_unnest_json_array("page", "$.docs", "place", "doc")}
        FROM (SELECT *, {json_of_type("body", "OBJECT")} AS page FROM book_pages)),
    books AS (
        SELECT {json_value("doc", "$.key", "string")} AS book_key, doc
        FROM documents WHERE book_key IS NOT NULL
        QUALIFY 1 = row_number()
            OVER (PARTITION BY book_key ORDER BY search_id DESC, page_offset DESC, place DESC))"""

_LIST_FIELDS = ("author_key", "author_name", "language", "ia")

_ITEMS_CTE = "items AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT 'books__{name}' AS table_name, book_key, list_index,
            {json_value("item", "$", "string")} AS value
        FROM (SELECT book_key, {_unnest_json_array("doc", f"$.{name}", "list_index", "item")} FROM books)"""
        for name in _LIST_FIELDS
    )
)

_EDITIONS_CTE = f"""
    editions AS (
        SELECT book_key, {_unnest_json_array("doc", "$.editions.docs", "edition_index", "edition")}
        FROM books),
    edition_languages AS (
        SELECT book_key, edition_index,
            {_unnest_json_array("edition", "$.language", "language_index", "item")}
        FROM editions)"""

BOOKS = f"""
    WITH {_BOOKS_CTE}
    SELECT book_key,
        {json_value("doc", "$.title", "string")} AS title,
        {json_value("doc", "$.subtitle", "string")} AS subtitle,
        {json_value("doc", "$.first_publish_year", "integer")} AS first_publish_year,
        {json_value("doc", "$.edition_count", "integer")} AS edition_count,
        {json_value("doc", "$.has_fulltext", "boolean")} AS has_fulltext,
        {json_value("doc", "$.editions.numFound", "integer")} AS editions__num_found,
        {json_value("doc", "$.ratings.average", "float")} AS ratings__average,
        {json_value("doc", "$.ratings.count", "integer")} AS ratings__count
    FROM books"""

BOOK_LIST_ITEMS = f"WITH {_BOOKS_CTE}, {_ITEMS_CTE} SELECT * FROM items"

EDITION_LANGUAGES = f"""
    WITH {_BOOKS_CTE}, {_EDITIONS_CTE}
    SELECT book_key, edition_index, language_index,
        {json_value("edition", "$.key", "string")} AS edition_key,
        {json_value("edition", "$.title", "string")} AS edition_title,
        {json_value("item", "$", "string")} AS language
    FROM editions LEFT JOIN edition_languages USING (book_key, edition_index)"""

BOOK_TABLE_SIZES = f"""
    WITH {_BOOKS_CTE}, {_ITEMS_CTE}, {_EDITIONS_CTE}
    SELECT 'books' AS table_name, count(*) AS row_count FROM books
    UNION ALL SELECT 'books__editions__docs', count(*) FROM editions
    UNION ALL SELECT 'books__editions__docs__language', count(*) FROM edition_languages
    """ + " ".join(
    f"UNION ALL SELECT 'books__{name}', count(*) FROM items WHERE table_name = 'books__{name}'"
    for name in _LIST_FIELDS
)

SEARCH_COMPLETENESS = f"""
    WITH pages AS (
        SELECT search_id, page_offset, {json_value("page", "$.numFound", "integer")} AS total,
            CASE WHEN total IS NOT NULL AND json_type(page, '$.docs') = 'ARRAY'
                THEN json_array_length(page, '$.docs') END AS size
        FROM (SELECT *, {json_of_type("body", "OBJECT")} AS page FROM book_pages)),
    announced AS (
        SELECT *, max(total) FILTER (page_offset = 0 AND size IS NOT NULL)
            OVER (PARTITION BY search_id) AS num_found
        FROM pages),
    judged AS (
        SELECT *, page_offset % 100 = 0 AND page_offset BETWEEN 0 AND greatest(num_found - 1, 0)
            AS wanted
        FROM announced)
    SELECT search_id, num_found, greatest((num_found - 1) // 100 + 1, 1) AS wanted_pages,
        wanted_pages - count(*) FILTER (wanted) AS absent_pages,
        count(*) FILTER (wanted AND size IS NULL) AS unreadable_pages,
        count(*) FILTER (NOT wanted) AS surplus_pages,
        CAST(coalesce(sum(size) FILTER (wanted), 0) AS BIGINT) AS docs_received,
        coalesce(absent_pages + unreadable_pages = 0 AND docs_received = num_found, false)
            AS complete
    FROM judged GROUP BY search_id, num_found"""

DOCUMENT_PATHS = f"""
    WITH RECURSIVE {_BOOKS_CTE},
    nodes(search_id, page_offset, place, trail, node) AS (
        SELECT search_id, page_offset, place, '', doc FROM documents WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT search_id, page_offset, place,
            trail || coalesce('__' || unnest(json_keys(node)), '[]'),
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
        FROM nodes)
    SELECT trail[3:] AS path,
        CASE WHEN {json_value("node", "$", "integer")} IS NOT NULL THEN 'integer'
            WHEN json_type(node) IN ('DOUBLE', 'UBIGINT') THEN 'float'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS json_type,
        count(*) AS occurrences, count(DISTINCT (search_id, page_offset, place)) AS documents
    FROM nodes WHERE trail <> '' GROUP BY ALL"""

AUTHOR_LANGUAGES = f"""
    WITH {_BOOKS_CTE}, {_ITEMS_CTE}
    SELECT author.value AS author_key, lower(trim(tongue.value, ' ')) AS language,
        count(DISTINCT book_key) AS books,
        min({json_value("doc", "$.first_publish_year", "integer")}) AS first_year
    FROM books JOIN items AS author USING (book_key) JOIN items AS tongue USING (book_key)
    WHERE author.table_name = 'books__author_key' AND tongue.table_name = 'books__language'
        AND author.value IS NOT NULL AND tongue.value IS NOT NULL
    GROUP BY ALL"""

AUTHOR_NETWORKS = f"""
    WITH RECURSIVE {_BOOKS_CTE}, {_ITEMS_CTE},
    credits AS (
        SELECT book_key, value FROM items
        WHERE table_name = 'books__author_key' AND value IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT a.value AS source, b.value AS target
        FROM credits AS a JOIN credits AS b USING (book_key)),
    reached(origin, author_key) AS (
        SELECT source, source FROM links GROUP BY source HAVING source = min(target)
        UNION
        SELECT origin, target FROM reached JOIN links ON source = author_key AND target > origin)
    SELECT author_key, min(origin) AS network_id,
        count(*) OVER (PARTITION BY min(origin)) AS network_size
    FROM reached GROUP BY author_key"""
