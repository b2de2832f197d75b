"""DuckDB SQL equivalents of the :mod:`signalmine.llm.queries` reports that SQL can express."""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS who, coalesce(text, '') AS said,
           if(role = 'assistant', said, '') AS learned,
           row_number() OVER (
               ORDER BY turn NULLS LAST, role NULLS FIRST, md5(text) NULLS FIRST
           ) AS place
    FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(who || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(learned))::BIGINT AS loss_chars,
       sha256(string_agg(learned, '' ORDER BY place)) AS loss_sha256,
       sum(14 + length(who) + length(
           replace(replace(replace(said, '\', '\b'), '###', '\h'), '</turn>', '\e')
       ))::BIGINT AS formatted_chars
FROM turns GROUP BY conv_id
"""
