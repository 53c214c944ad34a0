"""Small input tables in which odd rows are the rule. All content, the corrupt JSON too, is made up for the tests."""

import json
import math
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.brute_force import is_usable
from vecspark.jobs.tables import PASSAGE, PERSON, PRODUCT, SCHEMAS
from vecspark.schema import names

NAN, INF = math.nan, math.inf

EDGE_CASE_TEXTS = ['Q"u\\o\nte', "Zo\u00eb", "Zoe\u0308", "\U0001f331", "\uffee"]
FIELD_VALUES = {
    "name": [
        None,
        "",
        "Kelvuth",
        "Kelvuth ",
        "Tarnuvo",
        "Tarnuvo ",
        "tarnuvo",
        *EDGE_CASE_TEXTS,
    ],
    "age": [None, -1, 0, 25, 30, 40, 41, 999],
    "city": ["Orvendale"] * 4
    + [None, None, "", "orvendale", "Orvendale ", "It's", "\u00d6rvendale"],
    "rating": [None, NAN, 0.0, -0.0, 3.5, 3.6, 5.0],
    "price": [None, NAN, INF, -INF, -1.0, 0.0, 10.0, 49.99, 50.0, 100.0, 100.5],
    "topic": ["maps"] * 3 + [None, "", "null", "MAPS"],
    "edition": [None, 0, 2014, 2015, 2024],
    "body": [None, "", "line\r\nbreak\u2028", "long " * 4000],
}
OPS = ["upsert", "upsert", "delete", "DELETE", None]
COLLECTIONS = [PERSON, PRODUCT, PASSAGE]


def write_tables(spark, folder, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


class EdgeCaseTableGenerator:
    def __init__(self, seed=0, size=240):
        self.random, self.size = random.Random(seed), size
        self.pick = self.random.choice
        self.placeholders = {dim: self.plain_vector(dim) for dim in (16, 48, 64, 128)}
        self.ids = [
            -5,
            0,
            *self.random.sample(range(1, 3 * size), size),
            (1 << 62) + 1,
            (1 << 62) + 2,
        ]

    def plain_vector(self, dim):
        """Generate a valid vector. Euclidean vectors lie on a coarse grid so that distance ties are common."""
        if dim == 16:
            return [float(self.random.randint(-2, 2)) for _ in range(4)] + [1.0] * 12
        centre_rng = random.Random(self.random.randrange(4))
        return [
            centre_rng.gauss(0, 1) + self.random.gauss(0, 1 if i < 6 else 0.01)
            for i in range(dim)
        ]

    def vector(self, dim):
        draw = self.random.random()
        valid = self.plain_vector(dim)
        if draw < 0.33:
            scale = 1 if dim == 16 else self.pick([0.25, 1, 8])
            return [scale * x for x in self.placeholders[dim]]
        if draw < 0.5:
            corrupted = [
                valid[:-1] + [invalid_value] for invalid_value in (NAN, INF, -INF, None)
            ]
            outlier = [64 * x for x in valid]
            return self.pick(
                [
                    None,
                    None,
                    [],
                    valid[:-1],
                    valid + [1.0],
                    [0.0] * dim,
                    outlier,
                    *corrupted,
                ]
            )
        return valid

    def record(self, declaration):
        return {
            f.name: (
                self.vector(f.dim) if f.is_vector else self.pick(FIELD_VALUES[f.name])
            )
            for f in declaration.fields
        }

    def drifted(self, record):
        factor = self.pick([1, 1 + 2**-17, 1 - 2**-17, 1 + 2**-16])
        embedding = record["embedding"] and [
            x and x * factor for x in record["embedding"]
        ]
        return {name: record[name] for name in names(PERSON.fields)} | {
            "embedding": embedding
        }

    def json_text(self, values):
        def nullify_non_finite(value):
            if isinstance(value, list):
                return [nullify_non_finite(element) for element in value]
            return (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )

        values, key = {
            name: nullify_non_finite(value) for name, value in values.items()
        }, self.pick(list(values))
        text = json.dumps(
            values,
            ensure_ascii=self.pick([True, False]),
            sort_keys=self.pick([True, False]),
        )
        mutated = [
            values | {key: replacement}
            for replacement in ("41", 41.0, 41.5, True, [1, "2"], {"a": 1})
        ]
        mutated += [
            values | {"extra": 1},
            {name: value for name, value in values.items() if name != key},
        ]
        malformed = [
            None,
            "",
            "null",
            "[]",
            text[:-1],
            text + text,
            f"[{text}]",
            *map(json.dumps, mutated),
        ]
        return self.pick(malformed) if self.random.random() < 0.3 else text

    def log(self, sequence_col, rows):
        """Return the rows as a call log in random order, with some calls duplicated."""
        calls = [
            {
                sequence_col: 3 * i,
                "sent_at": datetime(2024, 3, self.pick([1, 15, 16, 30]), tzinfo=UTC),
                **row,
            }
            for i, row in enumerate(rows)
        ]
        calls += self.random.choices(calls, k=len(calls) // 5)
        return self.random.sample(calls, len(calls))

    def point(self, persons):
        declaration = self.pick([PERSON, *COLLECTIONS])
        record = (
            self.drifted(self.pick(persons))
            if declaration is PERSON
            else self.record(declaration)
        )
        if is_usable(record.get("other_embedding"), 48, cosine=True):
            record["other_embedding"] = [
                x / math.hypot(*record["other_embedding"])
                for x in record["other_embedding"]
            ]
        vectors = [
            {"name": name, "elements": record[name]}
            for name in reversed(names(declaration.vectors))
        ]
        return {
            "collection": (
                "passage"
                if declaration is PASSAGE
                else self.pick([declaration.name] * 9 + [""])
            ),
            "point_id": self.pick(
                ["hot", *[f"p{self.random.randrange(self.size)}"] * 2]
            ),
            "vectors": self.pick(
                [vectors] * 5
                + [None, [None, *vectors, {"name": "embedding", "elements": [1.0]}]]
            ),
            "vector_values": record.get("embedding"),
            "payload": self.json_text(
                {name: record[name] for name in names(declaration.scalars)}
            ),
        }

    def collection_name(self, declaration=None):
        return self.pick(
            [(declaration or self.pick(COLLECTIONS)).name] * 20 + [None, "person"]
        )

    def record_id(self):
        return self.pick(
            [
                self.ids[2],
                self.pick(self.ids),
                self.pick([None, 10**12, self.ids[-1], self.ids[-1] + 1]),
            ]
        )

    def delete(self):
        by_id = {"collection": self.collection_name(), "record_id": self.record_id()}
        by_reference = {
            "held_collection": self.collection_name(),
            "held_id": self.record_id(),
        }
        return self.pick(
            [by_id, by_reference] * 4
            + [{}, by_id | by_reference, by_id | {"held_id": 1}]
        )

    def person_write(self):
        by_id = {"record_id": self.record_id()}
        by_reference = {
            "held_call_no": self.pick(
                [3, 4, *[3 * self.random.randrange(self.size)] * 6]
            )
        }
        insert = {"op": "insert", **self.record(PERSON)}
        delete = self.pick(
            [by_id, by_reference, by_reference] * 3 + [{}, by_id | by_reference]
        )
        edge_cases = [insert | {"op": "INSERT"}, insert | by_id, delete | {"op": None}]
        return self.pick([insert, delete | {"op": "delete"}] * 6 + edge_cases)

    def typed_object(self):
        declaration = self.pick(COLLECTIONS)
        record, properties = self.record(declaration), []
        for field in declaration.scalars:
            data_type = "text" if field.kind == "str" else "number"
            properties.append(
                {
                    "name": field.name,
                    "data_type": data_type,
                    f"{data_type}_value": record[field.name],
                }
            )
        mutations = [
            {"name": None},
            {"name": "embedding"},
            {"data_type": None},
            {"data_type": "TEXT"},
        ]
        mutations += [{"text_value": "1"}]
        mutations += [
            {"number_value": number}
            for number in (41.5, NAN, INF, 2.0**63, -(2.0**63), 1e300, -0.0)
        ]
        mutated = self.pick([*properties, *[properties[1]] * 3]) | self.pick(mutations)
        malformed = [
            None,
            [],
            properties[1:],
            [None, *properties],
            [mutated, *properties],
            *[[*properties, mutated]] * 8,
        ]
        vectors = [
            {"name": name, "elements": record[name]}
            for name in names(declaration.vectors)
        ]
        extra_vectors = [
            {"name": name, "elements": [1.0]} for name in ("embedding", "undeclared")
        ]
        return {
            "collection": self.pick([declaration.name] * 15 + ["person"]),
            "object_id": self.pick(
                ["hot", *[f"o{self.random.randrange(self.size)}"] * 4]
            ),
            "properties": self.pick([properties[::-1]] * 10 + malformed),
            "vectors": self.pick(
                [vectors] * 3 + [None, [None, *vectors, *extra_vectors]]
            ),
        }

    def filter(self, declaration):
        field = self.pick(declaration.scalars)
        value_key = "text_value" if field.kind == "str" else "number_value"
        wrong_type = (
            {"number_value": 1.0} if field.kind == "str" else {"text_value": "1"}
        )
        op = self.pick(["eq", "eq", "lt", "lte", "gt", "gte"])
        valid = {
            "collection": declaration.name,
            "field": field.name,
            "op": op,
            value_key: self.pick(FIELD_VALUES[field.name]),
        }
        mutations = [
            {"op": "ne"},
            {"op": None},
            {"field": "embedding"},
            {"field": None},
            {"collection": None},
        ]
        mutations += [wrong_type, wrong_type | {value_key: None}]
        return self.pick(
            [valid] * 60 + [None, *(valid | mutation for mutation in mutations)]
        )

    def request(self):
        declaration = self.pick([PERSON, *COLLECTIONS])
        field = self.pick([None, *declaration.vectors, *declaration.vectors])
        return {
            "collection": self.collection_name(declaration),
            "filters": self.pick(
                [
                    None,
                    *(
                        [self.filter(declaration) for _ in range(n)]
                        for n in (0, 1, 1, 2, 2, 3)
                    ),
                ]
            ),
            "vector_field": field and self.pick([field.name] * 20 + ["name"]),
            "query_vector": field and self.vector(field.dim),
            "max_rows": self.pick([None, -1, 0, 1, 3, 3, 10, 10, 50, 2**31 - 1]),
            "with_vectors": self.pick([None, False, True]),
        }

    def tables(self):
        probe_range = range(self.size // 4)
        row_range = range(self.size)
        collection_rows = [
            [{d.id_column: key, **self.record(d)} for key in self.ids]
            for d in COLLECTIONS
        ]
        persons = collection_rows[0]
        line_schemas = [self.pick(COLLECTIONS) for _ in row_range]
        return {
            **dict(zip(("persons", "products", "passages"), collection_rows)),
            "new_persons": self.log(
                "insert_no",
                [
                    self.pick([self.record(PERSON), self.drifted(self.pick(persons))])
                    for _ in row_range
                ],
            ),
            "record_lines": [
                {
                    "line_no": -i,
                    "collection": self.collection_name(d),
                    "json_text": self.json_text(self.record(d)),
                }
                for i, d in enumerate(line_schemas)
            ],
            "service_points": [
                {"dump_no": -i, **self.point(persons)} for i in row_range
            ],
            "point_writes": self.log(
                "write_no",
                [{"op": self.pick(OPS), **self.point(persons)} for _ in row_range],
            ),
            "delete_requests": self.log(
                "delete_no", [self.delete() for _ in row_range]
            ),
            "id_lookups": [
                {
                    "lookup_no": i // 3,
                    "collection": self.collection_name(),
                    "record_id": self.record_id(),
                }
                for i in row_range
            ],
            "search_requests": self.log(
                "search_no", [self.request() for _ in row_range]
            ),
            "probes": [
                {
                    "probe_id": -i,
                    **self.record(PERSON),
                    "min_age": self.pick(FIELD_VALUES["age"]),
                    "passage_embedding": self.vector(128),
                }
                for i in probe_range
            ],
            "cell_pivots": [
                {"pivot_id": key, "embedding": self.vector(16)}
                for key in self.ids[:20] + self.ids[-2:]
            ],
            "embeddings": [
                {
                    "vec_id": key,
                    "embedding": self.vector(64),
                    "label": self.pick([None, 1, 2, 3]),
                }
                for key in self.ids
            ],
            "person_writes": self.log(
                "call_no", [self.person_write() for _ in row_range]
            ),
            "typed_objects": [
                {"dump_no": -i, **self.typed_object()} for i in range(3 * self.size)
            ],
        }
