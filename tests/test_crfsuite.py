"""Tests for importing CRFsuite models, using handwritten model dumps."""

import gzip

import pytest

from tests import brute_force
from tests.odd_tables import write_table
from tests.support import assert_same_rows, collect_rows, table_rows
from webentities.operators.tagging.features import FeatureTemplate
from webentities.operators.tagging.treebank import split_treebank_sentences
from webentities.plans import tagging
from webentities.sources.crfsuite import import_crfsuite_dump
from webentities.sources.tables import load
from webentities.sources.taggers import load_tagger, save_tagger

EXTERNAL_MODEL_DUMP = """
TRANSITIONS = {
  (1) B-PER --> I-PER: 4.000000
  (1) O --> I-PER: -9.000000
  (1) B-ORG --> I-ORG: 1.000000
}
STATE_FEATURES = {
  (0) bias --> O: 2.500000
  (0) bias --> I-PER: -2.000000
  (0) word.istitle() --> I-PER: 1.000000
  (0) word.istitle() --> B-LOC: 1.000000
  (0) -1:word.lower():mr. --> B-PER: 4.000000
  (0) w[-1]=in --> B-LOC: 2.000000
  (0) w[2]=Inc. --> B-ORG: 3.000000
  (0) +1:word.lower():inc. --> I-ORG: 3.000000
  (0) word[-3:]::30 --> B-TIME: 3.000000
  (0) word.isupper() --> B-ORG: 3.000000
  (0) BOS --> B-ORG: -0.700000
  (0) word.isdigit() --> B-DATE: 2.000000
  (0) __EOS__ --> B-DATE: 1.000000
}
"""


def write_dump_file(output_dir, text):
    (output_dir / "model.txt.gz").write_bytes(gzip.compress(text.encode()))
    return str(output_dir / "model.txt.gz")


def test_import_supports_external_feature_names_and_bio_labels(spark, tmp_path):
    text = "OK Mr. Ada Ode met NATO and Big Tin Inc. in Bergen, in haste, at 9:30. Take 7 of 1999"
    write_table(tmp_path, "page_texts", [(1, "http://a.test/", None, text)])
    mentions = tagging.pretrained_model_mentions(
        spark, str(tmp_path), write_dump_file(tmp_path, EXTERNAL_MODEL_DUMP)
    )
    assert collect_rows(
        mentions.orderBy("sent_no", "tok_no").select("token", "label")
    ) == [
        *(
            ("Ada", "PERSON"),
            ("Ode", "PERSON"),
            ("NATO", "ORGANIZATION"),
            ("Big", "ORGANIZATION"),
        ),
        *(
            ("Tin", "ORGANIZATION"),
            ("Bergen", "LOCATION"),
            ("9:30", "TIME"),
            ("1999", "DATE"),
        ),
    ]


def test_custom_templates_and_labels_round_trip_and_confidence_sums_over_bio_tags(
    spark, tmp_path
):
    path = write_dump_file(
        tmp_path,
        "(0) form=Xx --> B-MISC: 0.0\n(0) form=Xx --> I-MISC: 0.0\n(0) form=x --> O: 1.0",
    )
    imported = import_crfsuite_dump(
        spark, path, {"form": FeatureTemplate("", 0, "shape")}, {"MISC": "EVENT"}
    )
    tagger = load_tagger(spark, save_tagger(imported, str(tmp_path / "tagger")))
    tagged = tagger.with_confidence(
        spark.createDataFrame([(["Expo"],)], "tokens array<string>")
    )
    assert_same_rows(tagged, [(0, "Expo", "EVENT", 2 / 3)])


@pytest.mark.parametrize(
    "text, complaint",
    [
        (
            EXTERNAL_MODEL_DUMP + "  (0) -1:postag:NNP --> B-PER: 1.0",
            "'-1:postag' is unknown",
        ),
        (EXTERNAL_MODEL_DUMP + "  (0) w[0]|w[1]=a|b --> B-PER: 1.0", "is unknown"),
        (EXTERNAL_MODEL_DUMP + "  (0) w[-7]=a --> B-PER: 1.0", "offset"),
        (EXTERNAL_MODEL_DUMP + "  (0) bias --> B-MISC: 1.0", "B-MISC"),
        ("not a model", "no CRFsuite dump"),
    ],
    ids=["tag", "pair", "offset", "class", "nothing"],
)
def test_import_rejects_unsupported_or_invalid_dumps(spark, tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        import_crfsuite_dump(spark, write_dump_file(tmp_path, text))


def test_imported_dump_matches_weights_table_on_treebank_tokens(
    spark, data_dir, tmp_path
):
    weights = table_rows(data_dir, "tagger_weights")
    lines = [
        "FILEHEADER = {",
        "  magic: lCRF",
        "}",
        "ATTRIBUTES = {",
        "      0: (0) a --> B: 1.0",
        "}",
    ]
    for row in weights:
        source = row["feature"].removeprefix("from=")
        lines.append(
            f"  ({source != row['feature']:d}) {source} --> {row['label']}: {row['weight'] / 1000:f}"
        )
    mentions = tagging.pretrained_model_mentions(
        spark, data_dir, write_dump_file(tmp_path, "\n".join(lines))
    )
    assert_same_rows(mentions, stored_model_mentions(spark, data_dir))


def stored_model_mentions(spark, data_dir):
    """Return the expected mentions from tagging Treebank-tokenized page texts with ``tagger_weights``."""
    model = brute_force.ChainModel(table_rows(data_dir, "tagger_weights"))
    return [
        (
            row.text_id,
            row.sent_no,
            tok_no,
            brute_force.url_host(row.url),
            original,
            label,
        )
        for row in split_treebank_sentences(
            load(spark, data_dir, "page_texts")
        ).collect()
        for tok_no, (original, label) in enumerate(
            zip(row.originals, model.best_labels(row.tokens))
        )
        if label != "O"
    ]
