"""DuckDB reference SQL for the semantic id queries with exact results."""

from placeweave.queries import sql_parts as sql


def _subvectors(vector_table: str, key: str) -> str:
    return f"""(
        SELECT {key}, subspace, token,
               embedding[2 * subspace + 1]::DOUBLE AS x, embedding[2 * subspace + 2]::DOUBLE AS y,
               (x - centroid[1]::DOUBLE) ** 2 + (y - centroid[2]::DOUBLE) ** 2 AS error
        FROM {vector_table}, start_codebook
        QUALIFY row_number() OVER (PARTITION BY {key}, subspace ORDER BY error, token) = 1)"""


_IDS = f"""usable AS (
        FROM place_vectors
        WHERE len(embedding) = 128 AND len(list_filter(embedding, lambda v: isfinite(v))) = 128
          AND len(list_filter(embedding, lambda v: v != 0)) > 0),
    pieces AS {_subvectors("usable", "gers_id")},
    ids AS (
        SELECT gers_id, list(token ORDER BY subspace) AS tokens, sum(error) AS squared_error
        FROM pieces GROUP BY ALL),
    links AS (
        SELECT a.gers_id AS left_id, b.gers_id AS right_id, count(*)::INT AS shared_tokens
        FROM pieces a JOIN pieces b USING (subspace, token)
        WHERE left_id != right_id GROUP BY ALL HAVING count(*) >= 43)"""

SEMANTIC_ID_ENCODE = f"WITH {_IDS} SELECT * FROM ids"

QUANTIZATION_REPORT = f"""
    WITH {_IDS}
    SELECT subspace, var_pop(x) + var_pop(y) AS total_variance, avg(error) AS distortion,
           count(DISTINCT token)::INT AS tokens_used, entropy(token) AS entropy_bits
    FROM pieces GROUP BY ALL"""

SEMANTIC_ID_COLLISIONS = f"""
    WITH {_IDS}
    SELECT gers_id, min(gers_id) OVER equal AS group_id, count(*) OVER equal AS group_size,
           (row_number() OVER (equal ORDER BY gers_id) - 1)::INT AS suffix_no
    FROM ids WINDOW equal AS (PARTITION BY tokens) QUALIFY group_size > 1"""

SEMANTIC_JACCARD_GRAPH = f"""
    WITH {_IDS}
    SELECT *, shared_tokens / (128 - shared_tokens) AS jaccard FROM links
    WHERE left_id < right_id"""

SEMANTIC_GRAPH_COMPONENTS = f"""
    WITH RECURSIVE {_IDS},
    {sql.reachable("SELECT gers_id FROM usable", "SELECT left_id, right_id FROM links")}
    SELECT node AS gers_id, (SELECT count(*) FROM links WHERE left_id = node) AS degree,
           min(member) AS component_id, count(*) AS component_size
    FROM reach GROUP BY node"""

RETRIEVAL_RECALL_AT_K = f"""
    WITH {_IDS},
    scores AS (
        SELECT 'tokens' AS method, probe_id, gers_id, count(*) FILTER (a.token = b.token) AS score
        FROM {_subvectors("search_probes", "probe_id")} a JOIN pieces b USING (subspace) GROUP BY ALL
        UNION ALL
        SELECT 'cosine', probe_id, b.gers_id,
               round(list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]), 9)
        FROM search_probes a, usable b),
    ranks AS (
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY method, probe_id ORDER BY score DESC, gers_id) AS rank_no
              FROM scores)
        SEMI JOIN search_probes USING (probe_id, gers_id))
    SELECT *, hit_count / nullif(probe_count, 0) AS recall
    FROM (SELECT method, k, (SELECT count(*) FROM search_probes) AS probe_count,
                 count(*) FILTER (rank_no <= k) AS hit_count
          FROM unnest(['tokens', 'cosine']) AS methods(method)
          LEFT JOIN ranks USING (method), unnest([1, 10, 100]) AS sizes(k)
          GROUP BY method, k)"""
