"""The jobs of the library: each function takes (spark, data_dir) plus parameters.

``data_dir`` is a folder holding the input tables as Parquet
(``people.parquet``, ``height_lines.parquet``, ...).  Jobs that write files
put them in a fresh folder under the cluster's shared checkpoint folder
unless an output path is given.
"""
