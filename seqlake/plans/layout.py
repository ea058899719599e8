"""Table and folder paths in the lake. The first component of each path is its zone."""

FASTA_FILES = "landing/fasta"
METADATA_FILES = "landing/metadata"
FASTA_STATUS = "landing/fasta_status"
METADATA_STATUS = "landing/metadata_status"
REJECTED_ATTEMPTS = "landing/rejected_attempts"
ACCESSIONS = "landing/accessions"
MANIFEST = "landing/manifest"

SEQUENCES = "silver/sequences"
ARCHIVE = "silver/archive"
MALFORMED_METADATA = "silver/malformed_metadata"
FILE_RECORDS = "silver/file_records"
RECORD_SOURCES = "silver/record_sources"
QUALITY_GATE_AUDIT = "silver/quality_gate_ledger"
LABEL_PROVENANCE = "silver/label_provenance"

KMER_COUNTS = "features/k{k}/counts"
VOCABULARY = "features/k{k}/vocabulary"
VECTORS = "features/k{k}/labelled"
UNLABELLED_VECTORS = "features/k{k}/unlabelled"

CLASSIFIER = "models/classifiers/{name}"
SPLIT = "models/split"
TEST_SCORES = "models/test_scores"
BEST_PREDICTIONS = "models/best_predictions"
BEST_CONFUSION = "models/best_confusion"
TRAINING_LOSS = "models/training_loss"
MODEL_METRICS = "models/metrics"
SCALE_CURVE = "models/scale_curve"
IMPUTED_SEGMENTS = "models/imputed_segments"
ANNOTATIONS = "models/annotations"
CANDIDATES = "models/reassortant_candidates"

SIMILARITY_EDGES = "graph/similarity_edges"
LINEAGE_MEMBERS = "graph/lineage_members"
PLACEMENTS = "graph/placements"
REASSORTMENT_EDGES = "graph/reassortment_edges"
SPREAD_EDGES = "graph/spread_edges"
LINEAGE_CENTRALITY = "graph/lineage_centrality"
COUNTRY_CENTRALITY = "graph/country_centrality"
CANDIDATE_LINEAGES = "graph/candidate_lineages"
GRAPH_VERTICES = "graph/store/vertices"
GRAPH_EDGES = "graph/store/edges"

# Root of a nested lake that isolates the curated sequences' lineages, and placements into them,
# from the lineages of the clean table.
CURATED = "curated"

MART_TABLE = "mart/{name}"

# Partition column for tables where the segment may be unknown.
SEGMENT_PARTITION_COLUMN = "segment_part"
