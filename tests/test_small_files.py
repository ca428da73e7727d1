"""Jobs over folders of many small files."""

import gzip

from trailmetrics.operators.files import pack_small_files, recompress_text


def _small_files(spark, folder):
    """A hundred files for every core, in three folders, half of them compressed."""
    texts = {}
    for i in range(100 * spark.sparkContext.defaultParallelism):
        place = folder / str(i % 3) / (f"{i}.txt.gz" if i % 2 else f"{i}.txt")
        place.parent.mkdir(parents=True, exist_ok=True)
        texts[place.name] = f"line {i}\n\nend\n".encode()
        place.write_bytes(gzip.compress(texts[place.name]) if i % 2 else texts[place.name])
    return texts


def test_small_files_are_packed_into_few(spark, tmp_path):
    texts = _small_files(spark, tmp_path / "in")
    packed = pack_small_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = {r.path.rpartition("/")[2]: bytes(r.content) for r in packed.collect()}
    assert {name: gzip.decompress(content) if name.endswith("gz") else content for name, content in got.items()} == texts
    assert len(packed.inputFiles()) <= 1.5 * spark.sparkContext.defaultParallelism + 1


def test_small_files_are_recompressed_into_few(spark, tmp_path):
    texts = _small_files(spark, tmp_path / "in")
    lines = recompress_text(spark, str(tmp_path / "in"), str(tmp_path / "out"), "gzip")
    assert sorted(r.value for r in lines.collect()) == sorted(line for text in texts.values() for line in text.decode().splitlines())
    assert len(lines.inputFiles()) <= 1.5 * spark.sparkContext.defaultParallelism + 1
