"""Small files and folder listings on whatever store the cluster uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file-system calls through the JVM, so paths may be on any cluster store."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        path = self._path(p)
        return path.getFileSystem(self.conf).exists(path)

    def children(self, p: str, files: bool = False) -> list[str]:
        path = self._path(p)
        fs = path.getFileSystem(self.conf)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)
                if (s.isFile() if files else s.isDirectory())]

    def write_new(self, p: str, text: str) -> bool:
        """Writes `text` to `p` only if `p` does not exist yet: the bytes go to a temporary file
        that is then renamed, so readers never see a partial file and only one writer wins."""
        final = self._path(p)
        fs = final.getFileSystem(self.conf)
        tmp = self._path(f"{final.getParent().toString()}/.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(tmp, final):
            fs.delete(tmp, False)
            return False
        return True

    def read_text(self, p: str) -> str:
        path = self._path(p)
        stream = path.getFileSystem(self.conf).open(path)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
