"""DuckDB SQL equivalents of the non-iterative clustering jobs."""

from tidemill.plans.sql import number, words

PARSED_POINTS = f"""
WITH cut AS (
    SELECT file_id, line_no, string_split(line, ',') AS sections,
           {number("sections[1]")} AS first_value,
           [{number("word")} FOR word IN {words("sections[2]")}] AS other_values
    FROM cluster_train_lines
)
SELECT file_id, line_no,
       CASE WHEN len(sections) < 2 THEN 'no_comma' WHEN len(other_values) <> 8 THEN 'wrong_length'
            WHEN list_count(other_values) < 8 THEN 'bad_feature'
            WHEN first_value IS NULL THEN 'unlabeled' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN first_value END AS label,
       CASE WHEN status IN ('ok', 'unlabeled') THEN other_values END AS features
FROM cut
"""
