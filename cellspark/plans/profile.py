"""Species and identifier profiling jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import load
from cellspark.functions.labels import identifier_kind as kind_of
from cellspark.functions.species import canonical_name, mito_prefix
from cellspark.operators import profiling as pf
from cellspark.operators.counts import drop_header_rows, gene_rows
from cellspark.session import stage_table
from cellspark.sources import mtx

log = logging.getLogger(__name__)


def identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Gene identifiers of every long-count sample, repeats kept."""
    return gene_rows(load(spark, root, "long_counts")).select("sample_id", "gene_id")


def identifier_kind(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored gene identifier classified as ensembl, entrez or symbol."""
    genes = load(spark, root, "long_counts").select("gene_id").filter(
        F.col("gene_id").isNotNull()).distinct()
    return genes.select("gene_id", kind_of("gene_id").alias("kind"))


def infer_gene_format(spark: SparkSession, root: str) -> DataFrame:
    """Identifier kind counts and majority format per sample."""
    return pf.infer_gene_format(identifiers(spark, root))


def score_ensembl(spark: SparkSession, root: str) -> DataFrame:
    return pf.ensembl_scores(pf.identifier_counts(identifiers(spark, root)))


def score_entrez(spark: SparkSession, root: str) -> DataFrame:
    return pf.entrez_scores(pf.identifier_counts(identifiers(spark, root)))


def score_symbol_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pf.pattern_scores(pf.identifier_counts(identifiers(spark, root)))


def score_symbol_markers(spark: SparkSession, root: str) -> DataFrame:
    ids = identifiers(spark, root)
    return pf.marker_scores(ids, load(spark, root, "markers"), pf.identifier_counts(ids))


def species_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the selected method per sample with winner and tie flags."""
    return pf.species_scores(identifiers(spark, root), load(spark, root, "markers")).drop("gene_format")


def infer_sample_profile(spark: SparkSession, root: str) -> DataFrame:
    """Species, gene format and distinct gene and cell counts per sample.

    Logs the samples whose species isn't that of the first sample.
    """
    cells = drop_header_rows(load(spark, root, "long_counts")).select("sample_id", "cell_id")
    profile = stage_table(pf.profile_samples(identifiers(spark, root), cells, load(spark, root, "markers")), "profile")
    for row in pf.species_disagreement(profile).toLocalIterator():
        log.warning("%s holds %s, the first sample %s", *row)
    return profile


def species_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose species differs from the dataset's (smallest sample ID's) species."""
    return pf.species_disagreement(infer_sample_profile(spark, root))


def sample_identifiers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return pf.sample_identifiers(identifiers(spark, root), n)


def infer_seurat_species(spark: SparkSession, root: str) -> DataFrame:
    """Rule cascade over the gene names of layered (rds) samples."""
    rds = load(spark, root, "manifest").filter(F.col("format") == "rds").select("sample_id").distinct()
    names = load(spark, root, "gene_var").join(rds, "sample_id", "left_semi").select(
        "sample_id", "gene_id")
    return pf.layered_species_cascade(names)


def species_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Canonical name, mitochondrial prefix and annotation availability per marker species."""
    species = load(spark, root, "markers").select("species").distinct()
    annotated = load(spark, root, "annotations").select("species").distinct().withColumn("_a", F.lit(True))
    return species.join(annotated, "species", "left").select(
        "species", canonical_name("species").alias("canonical"), mito_prefix("species").alias("mito_prefix"),
        F.coalesce("_a", F.lit(False)).alias("has_annotation"))


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Axis lengths of matrix-file samples, counting empty and repeated labels."""
    shapes = mtx.mtx_shape(load(spark, root, "mtx_lines"))
    genes = load(spark, root, "gene_var").groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_genes"))
    cells = load(spark, root, "cell_obs").groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_cells"))
    other = genes.join(cells, "sample_id", "full_outer").join(shapes.select("sample_id"), "sample_id", "left_anti")
    return shapes.unionByName(other).select(
        "sample_id", F.coalesce("n_genes", F.lit(0)).alias("n_genes"),
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"))


def read_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows with first-by-ID and last-by-cleaned-symbol markers.

    ``rank_first`` is 1 on the first row (by ``row_pos``) of each species and
    ID; ``rank_last`` is 1 on the last usable row of each species and cleaned
    symbol.  Both windows run over the fixed annotation table.
    """
    from pyspark.sql import Window
    from cellspark.functions.labels import clean_gene_name
    ann = load(spark, root, "annotations")
    usable = F.col("ensembl_id").isNotNull() & F.col("gene_symbol").isNotNull()
    by_id = Window.partitionBy("species", "ensembl_id").orderBy("row_pos")
    by_symbol = Window.partitionBy("species", "_usable", "_clean").orderBy(F.desc("row_pos"))
    return ann.withColumn("is_usable", usable).withColumn("_usable", usable).withColumn(
        "_clean", clean_gene_name("gene_symbol")).select(
        "species", "row_pos", "ensembl_id", "gene_symbol", "is_usable",
        (F.row_number().over(by_id) == 1).cast("int").alias("rank_first"),
        (F.col("_usable") & (F.row_number().over(by_symbol) == 1)).cast("int").alias("rank_last"))


# DuckDB statements over the input tables that state what the jobs above return.

from cellspark.functions import species as _sp


def _clean_sql(col: str) -> str:
    from cellspark.plans.long_counts import CLEAN_GENE_SQL
    return CLEAN_GENE_SQL.replace("gene_id", col)


def _full(col: str, pattern: str) -> str:
    return f"regexp_full_match({col}, '{pattern}')"


_ENS_ANY = "|".join(f"(?:{p})" for p in _sp.ENSEMBL_ID_PATTERNS.values())
_IDS = ("ids AS (SELECT sample_id, gene_id FROM long_counts "
        "WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL)")
_KIND = (f"CASE WHEN {_full('gene_id', _ENS_ANY)} THEN 'ensembl' "
         f"WHEN regexp_full_match(gene_id, '[0-9]+') THEN 'entrez' ELSE 'symbol' END")

IDENTIFIER_KIND_SQL = f"""
SELECT gene_id, {_KIND} AS kind FROM (SELECT DISTINCT gene_id FROM long_counts WHERE gene_id IS NOT NULL)"""

INFER_GENE_FORMAT_SQL = f"""WITH {_IDS},
k AS (SELECT sample_id, CAST(count_if(kind = 'ensembl') AS BIGINT) AS e, CAST(count_if(kind = 'entrez') AS BIGINT) AS n,
             CAST(count_if(kind = 'symbol') AS BIGINT) AS s
      FROM (SELECT sample_id, {_KIND} AS kind FROM ids) GROUP BY ALL)
SELECT sample_id, e AS n_ensembl, n AS n_entrez, s AS n_symbol,
       CASE WHEN e > n AND e > s THEN 'Ensembl Id' WHEN n > s THEN 'Entrez Id' ELSE 'gene symbol' END AS gene_format
FROM k"""

SCORE_ENSEMBL_SQL = f"""WITH {_IDS},
p AS (SELECT * FROM (VALUES {", ".join(f"('{k}', '{v}')" for k, v in _sp.ENSEMBL_ID_PATTERNS.items())}) p(species, pat)),
n AS (SELECT sample_id, count(*) AS n FROM ids GROUP BY ALL),
h AS (SELECT sample_id, species, count(*) AS hits FROM ids JOIN p ON regexp_full_match(gene_id, pat) GROUP BY ALL)
SELECT sample_id, species, hits / n AS score FROM h JOIN n USING (sample_id)"""

_RANGES = ", ".join(f"('{k}', {lo}, {hi})" for k, (lo, hi) in _sp.ENTREZ_RANGES.items())
SCORE_ENTREZ_SQL = f"""WITH {_IDS},
num AS (SELECT sample_id, CASE WHEN ltrim(gene_id, '0') = '' THEN 0
                               WHEN length(ltrim(gene_id, '0')) <= 9 THEN CAST(ltrim(gene_id, '0') AS BIGINT) END AS v
        FROM ids WHERE regexp_full_match(gene_id, '[0-9]+')),
r AS (SELECT * FROM (VALUES {_RANGES}) r(species, lo, hi)),
n AS (SELECT sample_id, count(*) AS n, count_if(v = 0) AS zeros FROM num GROUP BY ALL),
h AS (SELECT sample_id, species, count(*) AS hits FROM num JOIN r ON v BETWEEN lo AND hi GROUP BY ALL),
fb AS (SELECT * FROM (VALUES ('human', 0.6, true), ('mouse', 0.3, true), ('rat', 0.1, true),
                             ('zebrafish', 0.4, false), ('fly', 0.3, false), ('worm', 0.3, false)) f(species, score, zero))
SELECT sample_id, species, hits / n AS score FROM h JOIN n USING (sample_id)
UNION ALL
SELECT n.sample_id, fb.species, fb.score FROM n JOIN fb ON fb.zero = (n.zeros = n.n)
WHERE n.sample_id NOT IN (SELECT sample_id FROM h)"""

_PATTERNS = ", ".join(f"('{k}', '{'|'.join(f'(?:{p})' for p in v)}')" for k, v in _sp.SYMBOL_PATTERNS.items())
SCORE_SYMBOL_PATTERNS_SQL = f"""WITH {_IDS},
p AS (SELECT * FROM (VALUES {_PATTERNS}) p(species, pat)),
n AS (SELECT sample_id, count(*) AS n FROM ids GROUP BY ALL),
h AS (SELECT sample_id, species, count(*) AS hits FROM ids JOIN p ON regexp_full_match(gene_id, pat) GROUP BY ALL)
SELECT sample_id, species, 1.1 * hits / n AS score FROM h JOIN n USING (sample_id)
UNION ALL
SELECT sample_id, 'human', 0.1 FROM n WHERE sample_id NOT IN (SELECT sample_id FROM h)"""

SCORE_SYMBOL_MARKERS_SQL = f"""WITH {_IDS},
n AS (SELECT sample_id, count(*) AS n FROM ids GROUP BY ALL),
h AS (SELECT i.sample_id, m.species, count(DISTINCT i.gene_id) AS hits
      FROM ids i JOIN (SELECT DISTINCT species, symbol FROM markers) m ON m.symbol = i.gene_id GROUP BY ALL)
SELECT sample_id, species, 10.0 * hits / n AS score FROM h JOIN n USING (sample_id)"""

_CANON = ", ".join(f"('{k}', '{v}')" for k, v in _sp.CANONICAL_NAMES.items())
_MITO = ", ".join(f"('{k}', '{v}')" for k, v in _sp.MITO_PREFIXES.items())
SPECIES_ATTRIBUTES_SQL = f"""
WITH s AS (SELECT DISTINCT species FROM markers),
c AS (SELECT * FROM (VALUES {_CANON}) c(species, canonical)),
m AS (SELECT * FROM (VALUES {_MITO}) m(species, prefix)),
a AS (SELECT DISTINCT species FROM annotations)
SELECT s.species, c.canonical, coalesce(m.prefix, 'MT-') AS mito_prefix, a.species IS NOT NULL AS has_annotation
FROM s LEFT JOIN c ON c.species = s.species LEFT JOIN m ON m.species = lower(s.species)
LEFT JOIN a ON a.species = s.species"""

SAMPLE_IDENTIFIERS_SQL = f"""WITH {_IDS}
SELECT sample_id, gene_id FROM (
  SELECT sample_id, gene_id, row_number() OVER (PARTITION BY sample_id ORDER BY md5(gene_id), gene_id) AS r
  FROM (SELECT DISTINCT sample_id, gene_id FROM ids)) WHERE r <= 100"""

MATRIX_SHAPE_SQL = r"""
WITH l AS (SELECT sample_id, role, line_no, regexp_replace(line, '\r\z', '') AS line FROM mtx_lines
           WHERE role IN ('features', 'barcodes')),
last AS (SELECT sample_id, role, max(line_no) AS m FROM l GROUP BY ALL),
mtx AS (SELECT l.sample_id, CAST(count_if(l.role = 'features') AS BIGINT) AS n_genes,
               CAST(count_if(l.role = 'barcodes') AS BIGINT) AS n_cells
        FROM l JOIN last USING (sample_id, role) WHERE NOT (l.line_no = last.m AND l.line = '') GROUP BY ALL),
g AS (SELECT sample_id, count(*) AS n FROM gene_var GROUP BY ALL),
c AS (SELECT sample_id, count(*) AS n FROM cell_obs GROUP BY ALL),
o AS (SELECT coalesce(g.sample_id, c.sample_id) AS sample_id, CAST(coalesce(g.n, 0) AS BIGINT) AS n_genes,
             CAST(coalesce(c.n, 0) AS BIGINT) AS n_cells FROM g FULL OUTER JOIN c USING (sample_id))
SELECT * FROM mtx UNION ALL SELECT * FROM o WHERE sample_id NOT IN (SELECT sample_id FROM mtx)"""

_CASCADE_ENS = "|".join(f"(?:{_sp.ENSEMBL_ID_PATTERNS[s]})" for s in _sp.CASCADE_ENSEMBL_SPECIES)
INFER_SEURAT_SPECIES_SQL = f"""
WITH names AS (SELECT sample_id, gene_id FROM gene_var
               WHERE sample_id IN (SELECT sample_id FROM manifest WHERE format = 'rds')),
c AS (SELECT sample_id, count(*) AS n, count_if({_full('gene_id', _CASCADE_ENS)}) AS ens,
             count_if(regexp_full_match(gene_id, '[0-9]+')) AS dig,
             quantile_cont(CASE WHEN regexp_full_match(gene_id, '[0-9]+') THEN CAST(gene_id AS DOUBLE) END, 0.5) AS med,
             count_if(regexp_full_match(gene_id, '[A-Z]{{2,}}')) AS up,
             count_if(regexp_matches(gene_id, '^[A-Z][a-z]+')) AS cap,
             {", ".join(f"count_if({_full('gene_id', _sp.ENSEMBL_ID_PATTERNS[s])}) AS e_{s}" for s in _sp.CASCADE_ENSEMBL_SPECIES)}
      FROM names GROUP BY ALL),
s AS (SELECT sample_id,
        CASE WHEN ens > 0.5 * n THEN
               CASE WHEN e_human > e_mouse AND e_human > e_rat THEN 'human' WHEN e_mouse > e_rat THEN 'mouse'
                    WHEN e_rat > 0 THEN 'rat' WHEN e_zebrafish > 0 THEN 'zebrafish' WHEN e_chicken > 0 THEN 'chicken'
                    WHEN e_cow > 0 THEN 'cow' WHEN e_pig > 0 THEN 'pig' ELSE 'human' END
             WHEN dig > 0.5 * n THEN
               CASE WHEN med < 100000 THEN 'human' WHEN med < 200000 THEN 'mouse' WHEN med < 300000 THEN 'rat'
                    ELSE 'human' END
             WHEN up > 0.3 * n THEN 'human' WHEN cap > 0.3 * n THEN 'mouse' ELSE 'human' END AS sp,
        CASE WHEN ens > 0.5 * n THEN 'Ensembl Id' WHEN dig > 0.5 * n THEN 'Entrez Id' ELSE 'gene symbol' END AS fmt
      FROM c),
canon AS (SELECT * FROM (VALUES {_CANON}) c(sp, canonical))
SELECT sample_id, canonical AS species, fmt AS gene_format FROM s JOIN canon USING (sp)"""

READ_ANNOTATIONS_SQL = f"""
SELECT species, row_pos, ensembl_id, gene_symbol,
       ensembl_id IS NOT NULL AND gene_symbol IS NOT NULL AS is_usable,
       CAST(row_number() OVER (PARTITION BY species, ensembl_id ORDER BY row_pos) = 1 AS INT) AS rank_first,
       CAST(ensembl_id IS NOT NULL AND gene_symbol IS NOT NULL AND row_number() OVER (
              PARTITION BY species, ensembl_id IS NOT NULL AND gene_symbol IS NOT NULL,
                           {_clean_sql('gene_symbol')} ORDER BY row_pos DESC) = 1 AS INT) AS rank_last
FROM annotations"""
