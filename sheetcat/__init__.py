"""sheetcat: turn large collections of messy spreadsheets into clean, catalogued, queryable data on Spark.

The package is organised by what each layer does:

- ``sources``   reads uploaded workbook files, the stored tables and run-stamped snapshots;
- ``functions`` holds reusable column expressions (text cleaning, number parsing, vector maths)
                and scalable building blocks (exact median, split running sums, distributed ranks);
- ``operators`` holds the DataFrame-to-DataFrame operators: sheet structure, column profiles,
                relations, findings, review, catalog, search and portfolio analytics;
- ``plans``     wires operators into whole jobs that read a folder of tables and write results;
- ``streaming`` keeps derived tables current while their inputs arrive as streams.
"""

__version__ = "0.1.0"
