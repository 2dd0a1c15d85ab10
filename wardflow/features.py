"""Feature definitions and configuration for the derived tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields

# The bedside features, in column order.
FEATURES = (
    "capillary_refill",
    "diastolic_bp",
    "fio2",
    "gcs_eye",
    "gcs_motor",
    "gcs_total",
    "gcs_verbal",
    "glucose",
    "heart_rate",
    "height",
    "mean_bp",
    "oxygen_saturation",
    "respiratory_rate",
    "systolic_bp",
    "temperature",
    "weight",
    "ph",
)

# The Glasgow Coma Scale (GCS) is charted as three components; the total is derived from them.
GCS_COMPONENTS = ("gcs_eye", "gcs_motor", "gcs_verbal")
GCS_TOTAL = "gcs_total"

# Stay-level label and demographic columns that are propagated to panel rows.
LABELS = ("outcome", "los_hours", "readmission")
DEMOGRAPHICS = ("age", "sex")
PANEL_LABELS = (*LABELS, *DEMOGRAPHICS)

# Default values imputed for features that have not been measured yet.
NORMAL_VALUES = {
    "capillary_refill": 0.0,
    "diastolic_bp": 59.0,
    "fio2": 0.21,
    "gcs_eye": 4.0,
    "gcs_motor": 6.0,
    "gcs_verbal": 5.0,
    "glucose": 128.0,
    "heart_rate": 86.0,
    "height": 170.0,
    "mean_bp": 77.0,
    "oxygen_saturation": 98.0,
    "respiratory_rate": 19.0,
    "systolic_bp": 118.0,
    "temperature": 36.6,
    "weight": 81.0,
    "ph": 7.4,
}

# One-hot vocabularies for the two categorical features that are computed rather than entered as text,
# in lexicographic order. Vocabularies for the GCS components come from the item dictionary.
COMPUTED_VOCABULARIES = {
    "capillary_refill": ["0.0", "1.0"],
    GCS_TOTAL: sorted(str(total) for total in range(3, 16)),
}


def charted(features: Iterable[str]) -> list[str]:
    """Return the features read from chart events, i.e. all except the derived GCS total."""
    return [name for name in features if name != GCS_TOTAL]


@dataclass(frozen=True)
class MappingFile:
    """A custom item dictionary for a study, stored as a CSV file.

    headers: the file's header names for the `itemid`, `variable` and `label` columns.
    variables: mapping from the file's variable names to feature names.
    """

    path: str
    headers: Mapping[str, str] = field(default_factory=dict)
    variables: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """Configuration for a study's derived tables.

    window: number of most recent charted days per admission to keep as separate rows.
    one_hot: whether to keep GCS components as text and one-hot encode the categorical features.
    horizon_days: days after ICU discharge within which a return or death counts as a readmission.
    features: feature columns, in order.
    merged_features: features or individual indicator columns to keep in the merged table; None keeps all.
    labels, demographics: columns from the stay labels table to include in a panel.
    categorical: mapping from each feature that `one_hot` encodes to its vocabulary; None uses the five defaults.
    scores: label-to-score mapping per GCS component, overriding the item dictionary's choices.
    dictionary: custom item dictionary that overrides the one in the source data.
    """

    window: int = 7
    one_hot: bool = False
    horizon_days: int = 30
    features: tuple[str, ...] = FEATURES
    merged_features: tuple[str, ...] | None = None
    labels: tuple[str, ...] = LABELS
    demographics: tuple[str, ...] = DEMOGRAPHICS
    categorical: Mapping[str, Sequence[str | float]] | None = None
    scores: Mapping[str, Mapping[str, int | None]] | None = None
    dictionary: MappingFile | None = None

    @classmethod
    def from_values(cls, config: Mapping) -> "Settings":
        """Create settings from a parsed TOML or JSON document."""
        if unknown := config.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"Unknown setting(s) {', '.join(sorted(unknown))}")
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        dictionary_config = kwargs.pop("dictionary", None)
        return cls(
            **kwargs, dictionary=dictionary_config and MappingFile(**dictionary_config)
        )

    @property
    def stay_columns(self) -> tuple[str, ...]:
        """The label columns followed by the demographic columns."""
        return (*self.labels, *self.demographics)

    def __post_init__(self) -> None:
        if self.window < 0:
            raise ValueError(f"window must not be negative, got {self.window}")
        if self.horizon_days <= 0:
            raise ValueError(f"horizon_days must be positive, got {self.horizon_days}")
        if GCS_TOTAL in self.features and not set(GCS_COMPONENTS) <= set(self.features):
            raise ValueError(
                f"{GCS_TOTAL} needs the features {', '.join(GCS_COMPONENTS)}"
            )
        if unknown := set(self.categorical or ()) - set(self.features):
            raise ValueError(
                f"The categorical {', '.join(sorted(unknown))} must be among the features"
            )
