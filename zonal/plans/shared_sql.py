"""SQL building blocks (DuckDB dialect) shared by the reference SQL of several analyses.

The reference SQL restates an analysis over the input tables, registered as
views under their names, without any of the Spark code; tests compare the two.
These fragments are common table expressions, meant to follow ``WITH``.
"""

from __future__ import annotations

from zonal.functions.text import name_key_sql, parse_price_sql


def zone_segments_cte(table: str, id_col: str, parent_expr: str) -> str:
    """CTEs ``zone_segs`` and ``zone_boxes``: every ring segment and part box of a zone table."""
    return f"""
zone_geo AS (
  SELECT {id_col} AS zid, {parent_expr} AS zparent,
         [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])] AS parts
  FROM {table} WHERE json_extract_string(geometry, '$.type') = 'Polygon'
  UNION ALL
  SELECT {id_col}, {parent_expr}, CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
  FROM {table} WHERE json_extract_string(geometry, '$.type') = 'MultiPolygon'),
zone_parts AS (SELECT zid, zparent, pn, parts[pn] AS part
               FROM (SELECT zid, zparent, parts, unnest(generate_series(1, len(parts))) AS pn FROM zone_geo)),
zone_rings AS (SELECT zid, zparent, pn, unnest(part) AS ring FROM zone_parts),
zone_segs AS (SELECT zid, zparent, pn, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
              FROM (SELECT *, unnest(generate_series(1, len(ring) - 1)) AS i FROM zone_rings)),
zone_boxes AS (SELECT zid, zparent, pn, least(min(x1), min(x2)) AS xmin, greatest(max(x1), max(x2)) AS xmax,
                      least(min(y1), min(y2)) AS ymin, greatest(max(y1), max(y2)) AS ymax
               FROM zone_segs GROUP BY 1, 2, 3)"""


COLONIA_SEGMENTS_CTE = zone_segments_cte("colonias", "colonia_id", "alcaldia_id")
NEIGHBOURHOOD_SEGMENTS_CTE = zone_segments_cte("neighbourhoods", "zone_id", "CAST(NULL AS BIGINT)")

# Places the points of a CTE ``pts (k, px, py)``: a part covers a point on any
# of its segments or by an odd count of +x ray crossings; the lowest zone wins.
PLACED_POINTS_CTE = """
valid_pts AS (SELECT k, px, py FROM pts WHERE px IS NOT NULL AND py IS NOT NULL AND NOT isnan(px) AND NOT isnan(py)
              AND px BETWEEN -180 AND 180 AND py BETWEEN -90 AND 90),
cand AS (SELECT p.k, p.px, p.py, b.zid, b.zparent, b.pn FROM valid_pts p JOIN zone_boxes b
         ON p.px BETWEEN b.xmin AND b.xmax AND p.py BETWEEN b.ymin AND b.ymax),
part_tests AS (
  SELECT c.k, c.zid, c.zparent, c.pn,
    bool_or((s.x2 - s.x1) * (c.py - s.y1) = (s.y2 - s.y1) * (c.px - s.x1)
            AND c.px BETWEEN least(s.x1, s.x2) AND greatest(s.x1, s.x2)
            AND c.py BETWEEN least(s.y1, s.y2) AND greatest(s.y1, s.y2)) AS on_edge,
    sum(CASE WHEN (s.y1 > c.py) <> (s.y2 > c.py)
              AND c.px < s.x1 + (s.x2 - s.x1) * (c.py - s.y1) / (s.y2 - s.y1) THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN zone_segs s ON s.zid = c.zid AND s.pn = c.pn GROUP BY 1, 2, 3, 4),
placed AS (SELECT k, min(zid) AS zid, arg_min(zparent, zid) AS zparent FROM part_tests
           WHERE on_edge OR crossings % 2 = 1 GROUP BY 1)"""

LATEST_SCRAPE_ROW_CTE = """
full_latest AS (SELECT d.* FROM (SELECT *, row_number() OVER (PARTITION BY listing_id
        ORDER BY scraped_at DESC, ingested_at DESC, price_raw ASC NULLS LAST, room_type ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM listings_scraped)) d WHERE rn = 1)"""

# Resolves the distinct names of a CTE ``names_in (p, raw)`` to colonias within
# alcaldia ``p``: one exact key match, else the single nearest key within two
# edits that has the same digits. Gives ``resolved (p, raw, match_status,
# colonia_id, distance)``.
RESOLVED_NAMES_CTE = f"""
rq AS (SELECT DISTINCT p, raw, {name_key_sql('raw')} AS k,
              regexp_replace({name_key_sql('raw')}, '[^0-9]', '', 'g') AS dg
       FROM names_in WHERE raw IS NOT NULL),
rd AS (SELECT alcaldia_id AS p, colonia_id AS zid, {name_key_sql('name')} AS k,
              regexp_replace({name_key_sql('name')}, '[^0-9]', '', 'g') AS dg FROM colonias),
rex AS (SELECT q.p, q.raw, count(*) AS n_exact, min(d.zid) AS zid FROM rq q JOIN rd d ON d.p = q.p AND d.k = q.k
        GROUP BY 1, 2),
rfz AS (SELECT q.p, q.raw, levenshtein(q.k, d.k) AS dist, d.zid FROM rq q JOIN rd d ON d.p = q.p AND d.dg = q.dg
        WHERE q.k <> '' AND d.k <> '' AND levenshtein(q.k, d.k) <= 2),
rbest AS (SELECT p, raw, dist, count(*) AS n, min(zid) AS zid FROM rfz
          WHERE (p, raw, dist) IN (SELECT (p, raw, min(dist)) FROM rfz GROUP BY p, raw) GROUP BY 1, 2, 3),
resolved AS (
  SELECT q.p, q.raw,
    CASE WHEN q.p IS NULL OR q.k = '' THEN 'unmatched' WHEN x.n_exact = 1 THEN 'exact'
         WHEN x.n_exact >= 2 THEN 'ambiguous' WHEN b.n IS NULL THEN 'unmatched' WHEN b.n = 1 THEN 'fuzzy'
         ELSE 'ambiguous' END AS match_status,
    CASE WHEN q.p IS NULL OR q.k = '' THEN NULL WHEN x.n_exact = 1 THEN x.zid WHEN x.n_exact >= 2 THEN NULL
         WHEN b.n = 1 THEN b.zid END AS colonia_id,
    CAST(CASE WHEN q.p IS NULL OR q.k = '' THEN NULL WHEN x.n_exact IS NOT NULL THEN 0 ELSE b.dist END AS INTEGER)
      AS distance
  FROM rq q LEFT JOIN rex x ON x.p = q.p AND x.raw = q.raw LEFT JOIN rbest b ON b.p = q.p AND b.raw = q.raw)"""

# The base listing table merged with each listing's latest scrape: ``merged``.
MERGED_CTE = f"""{LATEST_SCRAPE_ROW_CTE},
merged AS (
  SELECT coalesce(b.listing_id, s.listing_id) AS listing_id,
         coalesce(s.price_raw, b.price_raw) AS price_raw, coalesce(s.room_type, b.room_type) AS room_type,
         coalesce(s.rooms, b.rooms) AS rooms,
         CASE WHEN s.lon IS NOT NULL AND s.lat IS NOT NULL THEN s.lon ELSE b.lon END AS lon,
         CASE WHEN s.lon IS NOT NULL AND s.lat IS NOT NULL THEN s.lat ELSE b.lat END AS lat,
         CASE WHEN b.listing_id IS NULL THEN 'scraped' WHEN s.listing_id IS NULL THEN 'base' ELSE 'both' END AS origin
  FROM listings b FULL JOIN full_latest s ON s.listing_id = b.listing_id)"""

# Current clean listings with their colonia and alcaldia (``enr``).
PLACED_CURRENT_CTE = f"""{COLONIA_SEGMENTS_CTE}, {MERGED_CTE},
priced AS (SELECT *, {parse_price_sql('price_raw')} AS dprice FROM merged),
cur AS (SELECT listing_id, dprice, CAST(dprice AS DOUBLE) AS price, rooms, room_type, lon, lat FROM priced
        WHERE dprice IS NOT NULL AND dprice <> 0 AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon)
          AND NOT isnan(lat) AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
          AND (rooms IS NULL OR rooms >= 0)),
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM cur), {PLACED_POINTS_CTE},
enr AS (SELECT c.listing_id, p.zid AS colonia_id, p.zparent AS alcaldia_id, c.price, c.rooms, c.room_type, c.dprice
        FROM cur c LEFT JOIN placed p ON p.k = c.listing_id)"""

# The latest version of every crime report (``latest``), and neighbourhood name keys (``nb``).
LATEST_REPORTS_CTE = """
latest AS (
  SELECT r.report_id, r.occurred_at, r.reported_at, r.updated_at, r.offence, r.category,
         r.alcaldia, r.colonia, r.lon, r.lat, v.n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id
          ORDER BY updated_at DESC, offence ASC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM crime_reports)) r
  JOIN (SELECT report_id, count(DISTINCT updated_at) AS n_versions
        FROM crime_reports GROUP BY report_id) v USING (report_id)
  WHERE r.rn = 1)"""

NEIGHBOURHOOD_KEYS_CTE = f"""
nb AS (SELECT {name_key_sql('name')} AS k, CASE WHEN count(*) = 1 THEN min(zone_id) END AS zone_id
       FROM neighbourhoods GROUP BY 1)"""
