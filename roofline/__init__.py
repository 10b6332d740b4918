"""roofline: building heights from footprints and airborne LiDAR, on Spark.

The package turns a building register (2D footprints) and classified LiDAR
point clouds into one row per building with ground and roof height
percentiles, RMSE, flatness, point counts, provenance and a validity flag,
and adds the quality checks, raster validation, catalogue maintenance and
exports that a monthly national refresh needs.

Layout:

* ``functions``  column expressions: polygon area, centroid, boxes, point tests
* ``sources``    readers for the register, point records, rasters, GeoJSON, CSV
* ``operators``  DataFrame -> DataFrame steps (tiling, heights, buildings,
                 quality, validation, catalogue)
* ``sinks``      exports, snapshots, checksums and atomic publishing
* ``plans``      end-to-end jobs that read a table folder and compose operators
* ``streaming``  incremental ingestion of newly arrived point files
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
