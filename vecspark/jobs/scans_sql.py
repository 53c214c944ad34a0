"""DuckDB SQL reference queries for the expected output of the ``scans`` jobs."""

from vecspark.jobs import shared_sql as shared

SCAN_WITHOUT_VECTORS = "SELECT * REPLACE (NULL::FLOAT[] AS embedding, NULL::FLOAT[] AS other_embedding) FROM persons"

FILTER_TEXT_EQUALS = "SELECT * FROM persons WHERE city = 'Orvendale'"

FILTER_EQUALS_NULL = (
    "SELECT passage_id, topic, edition, body FROM passages WHERE topic IS NULL"
)

FILTER_NUMBER_RANGE = "SELECT * FROM products WHERE price >= 10 AND price < 50"

FILTER_TEXT_RANGE = (
    "SELECT * FROM products WHERE name > 'Kelvuth' AND name <= 'Tarnuvo'"
)

FILTER_CONJUNCTION = """
SELECT person_id, name, age, city, rating FROM persons
WHERE city = 'Orvendale' AND age BETWEEN 25 AND 40 AND rating > 3.5 AND NOT isnan(rating)
"""

FIRST_RECORDS = "SELECT (row_number() OVER (ORDER BY person_id))::INT AS rank, * FROM persons QUALIFY rank <= 100"

FIRST_FILTERED_RECORDS = """
SELECT (row_number() OVER (ORDER BY product_id))::INT AS rank, * FROM products
WHERE price > 100 AND NOT isnan(price) QUALIFY rank <= 100
"""

FETCH_BY_IDS = f"""
SELECT * FROM (SELECT DISTINCT * FROM id_lookups) JOIN {shared.ALL_RECORDS} USING (collection, record_id)
"""

FETCH_ONE_CHECKED = """
SELECT collection, point_id, count(dump_no) AS records,
       CASE records WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'multiple' END AS status,
       CASE records WHEN 1 THEN min(payload) END AS payload
FROM (SELECT DISTINCT collection, point_id FROM point_writes) LEFT JOIN service_points USING (collection, point_id)
GROUP BY collection, point_id
"""

VALIDATE_VECTOR_LENGTHS = """
SELECT *, 'Expected vector of length ' || expected || ', got ' || actual AS message FROM (
    SELECT 'persons', person_id, 'embedding', 16, len(embedding)::INT FROM persons
    UNION SELECT 'persons', person_id, 'other_embedding', 48, len(other_embedding)::INT FROM persons
    UNION SELECT 'passages', passage_id, 'embedding', 128, len(embedding)::INT FROM passages
    UNION SELECT 'new_persons', insert_no, 'embedding', 16, len(embedding)::INT FROM new_persons
    UNION SELECT 'new_persons', insert_no, 'other_embedding', 48, len(other_embedding)::INT FROM new_persons
) lengths(source_table, row_id, field, expected, actual)
WHERE actual <> expected
"""

VECTOR_LENGTHS_AND_NORMS = f"""
SELECT person_id, field, len(v)::INT AS dim,
       CASE WHEN {shared.finite("v")}
            THEN sqrt(coalesce(list_sum(list_transform(v, lambda x: x::DOUBLE * x)), 0)) END AS norm
FROM (SELECT person_id, 'embedding' AS field, embedding AS v FROM persons
      UNION ALL SELECT person_id, 'other_embedding', other_embedding FROM persons)
"""

NORMALIZE_VECTORS = (
    f"SELECT passage_id, {shared.unit('v')} AS unit_vector FROM {shared.PASSAGES}"
)
