"""Embedding links against brute force, and archives against what was written."""

import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa

from farebox.llm import vectors, warc
from farebox.llm.components import local_components
from farebox.session import folder_uri


def test_links_match_brute_force_and_odd_vectors_stand_alone(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    points = np.vstack([c + 0.12 * draw.normal(size=(20, 16)) for c in centres] + [draw.normal(size=(700, 16))])
    points = np.vstack([points, points[:5]]).astype(np.float32)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")).collect()
    by_id = {row.vec_id: row for row in found}
    assert len(by_id) == len(rows)
    count = np.array([by_id[i].n_links for i in range(len(points))])
    assert (count <= linked.sum(1)).all() and count.sum() >= 0.98 * linked.sum()
    component = local_components(len(points), *np.nonzero(linked))
    assert np.mean([by_id[i].component_id == component[i] for i in range(len(points))]) > 0.98
    assert all(by_id[10_000 + i].n_links == 0 and by_id[10_000 + i].kept for i in range(len(odd)))
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.link_vectors(empty).count() == 0


def test_no_link_of_a_small_group_is_lost_beside_a_large_one(spark):
    draw = np.random.default_rng(4)

    def units(*shape):
        points = draw.normal(size=shape)
        return points / np.linalg.norm(points, axis=1)[:, None]

    first = units(4000, 64)
    points = np.vstack([first, first + 0.45 * units(4000, 64), units(1, 64) + 0.25 * units(1500, 64)]).astype(np.float32)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = sorted(vectors.link_vectors(rows).collect(), key=lambda row: row.vec_id)
    assert [row.n_links for row in found] == linked.sum(1).tolist()
    assert [row.component_id for row in found] == local_components(len(points), *np.nonzero(linked)).tolist()


def test_memory_does_not_grow_with_the_pairs_of_a_large_group():
    draw = np.random.default_rng(6)
    count = 6000
    points = draw.normal(size=16) + 0.01 * draw.normal(size=(count, 16))
    shard = {"shard": [0], "node": [list(range(count))], "copies": [[1] * count], "exact": [points.tobytes()]}
    pair = pa.RecordBatch.from_pydict({f"{side}_{k}": v for side in ("own", "other") for k, v in shard.items()})
    tracemalloc.start()
    (found,) = vectors._compare(0.9)([pair])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("links").to_pylist() == [count - 1] * count
    assert set(found.column("root").to_pylist()) == {0}
    assert most < 100e6  # 18 million pairs of row numbers take 288 MB


def test_archived_pages_come_back(spark, tmp_path):
    long = "<p>é" * 100
    pages = [(3, "http://a/ x", long), (1, None, long), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u\r\nX: y", "")]
    pages += [(i, f"http://h/{i}", f"<html>{i}</html>" * 50) for i in range(10, 300)]
    rows = spark.createDataFrame([(*page, "d") for page in pages], "page_id long, url string, html string, digest string")
    found = {row.page_id: row for row in warc.read_archives(warc.write_archives(rows, folder_uri(str(tmp_path)))).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        content = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(content), sha256(content).hexdigest())
        assert row.payload == (None if page_id == 3 else content)
    assert (found[3].record_type, found[3].refers_to) == ("revisit", 1)
    assert {row.record_type for i, row in found.items() if i != 3} == {"response"}
    assert warc.read_archives(warc.write_archives(rows.limit(0), folder_uri(str(tmp_path / "none")))).count() == 0
