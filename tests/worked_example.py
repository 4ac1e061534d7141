"""Test tables small enough to compute every expected result by hand. Dataset x has no experiments."""

_OMICS = [
    (2, "b", 101, 0.5),
    (2, "b", 0, 1.3),
    (2, "a", 101, 1.9),
    (2, "a", 103, 1.9),
    (3, "a", 102, 2.5),
    (4, "x", 104, 1.0),
]

WORKED_EXAMPLE = {
    "datasets": [("a", 1), ("x", 2), ("b", 0)],
    "experiments": [
        (2, "b", "A", 24, "s1", "auc", 0.25),
        (2, "b", "A", 24, "s1", "auc", 0.75),
        (2, "b", "A", 24, "s1", "dss", 3.0),
        (10, "b", "B", None, "s1", "auc", 1.0),
        (2, "a", "A", 24, "s1", "auc", 0.125),
        (3, "a", "B", 48, "s2", "auc", 0.5),
        (3, "a", "C", 48, "s2", "unlisted", 9.0),
        (1, "withdrawn", "A", 24, "s1", "auc", 0.5),
    ],
    "genes": [
        (101, "b", 2, "GA", "E1", "ensembl_gene"),
        (101, "b", 0, "GA", "Z1", "alias"),
        (101, "b", 1, "GA", "E9", "ensembl_gene"),
        (102, "b", 3, "GB", "E2", "ensembl_gene"),
        (102, "b", 4, "GB2", "E3", "ensembl_gene"),
        (103, "a", 0, "GC", "E4", "ensembl_gene"),
    ],
    "transcriptomics": _OMICS,
    "copy_number": _OMICS,
    "mutations": [
        (2, "b", 101, "m1"),
        (2, "a", 101, "m1"),
        (2, "a", 101, "m2"),
        (3, "a", 102, None),
        (10, "b", 103, "m3"),
        (4, "x", 101, "m4"),
    ],
    "drugs": [
        ("A", "b", "ethanol", "CCO"),
        ("A", "a", "alcohol", "CCO"),
        ("A", "a", None, "OCC"),
        ("B", "a", None, None),
        ("Q", "a", None, "C/C=C\\C#N "),
        ("Z", "x", None, "O"),
    ],
}
