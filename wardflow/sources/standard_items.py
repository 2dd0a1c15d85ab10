"""The default item dictionary for exports that do not include one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from wardflow.functions.coma import choices_literal
from wardflow.operators.frames import create_literal_df

# The bedside system's items as (item id, target variable, label).
STANDARD_ITEMS = (
    (223951, "capillary_refill", "Capillary Refill R"),
    (224308, "capillary_refill", "Capillary Refill L"),
    (220051, "diastolic_bp", "Arterial Blood Pressure diastolic"),
    (220180, "diastolic_bp", "Non Invasive Blood Pressure diastolic"),
    (224643, "diastolic_bp", "Manual Blood Pressure Diastolic Left"),
    (225310, "diastolic_bp", "ART BP Diastolic"),
    (223835, "fio2", "Inspired O2 Fraction"),
    (220739, "gcs_eye", "GCS - Eye Opening"),
    (223901, "gcs_motor", "GCS - Motor Response"),
    (223900, "gcs_verbal", "GCS - Verbal Response"),
    (220621, "glucose", "Glucose (serum)"),
    (225664, "glucose", "Glucose finger stick"),
    (226537, "glucose", "Glucose (whole blood)"),
    (220045, "heart_rate", "Heart Rate"),
    (226707, "height", "Height"),
    (226730, "height", "Height (cm)"),
    (220052, "mean_bp", "Arterial Blood Pressure mean"),
    (220181, "mean_bp", "Non Invasive Blood Pressure mean"),
    (224322, "mean_bp", "IABP Mean"),
    (225312, "mean_bp", "ART BP mean"),
    (220227, "oxygen_saturation", "Arterial O2 Saturation"),
    (220277, "oxygen_saturation", "O2 saturation pulseoxymetry"),
    (220210, "respiratory_rate", "Respiratory Rate"),
    (224422, "respiratory_rate", "Spont RR"),
    (224689, "respiratory_rate", "Respiratory Rate (spontaneous)"),
    (224690, "respiratory_rate", "Respiratory Rate (Total)"),
    (220050, "systolic_bp", "Arterial Blood Pressure systolic"),
    (220179, "systolic_bp", "Non Invasive Blood Pressure systolic"),
    (224167, "systolic_bp", "Manual Blood Pressure Systolic Left"),
    (225309, "systolic_bp", "ART BP Systolic"),
    (227243, "systolic_bp", "Manual Blood Pressure Systolic Right"),
    (223761, "temperature", "Temperature Fahrenheit"),
    (223762, "temperature", "Temperature Celsius"),
    (226512, "weight", "Admission Weight (Kg)"),
    (226531, "weight", "Admission Weight (lbs.)"),
    (220274, "ph", "PH (Venous)"),
    (223830, "ph", "PH (Arterial)"),
)

# The bedside system's labels and scores for each Glasgow Coma Scale (GCS) component, in one-hot indicator order.
STANDARD_CHOICES = {
    "gcs_eye": {
        "1 No Response": 1,
        "2 To pain": 2,
        "3 To speech": 3,
        "4 Spontaneously": 4,
        "None": 0,
        "Spontaneously": 4,
        "To Pain": 2,
        "To Speech": 3,
    },
    "gcs_motor": {
        "1 No Response": 1,
        "2 Abnorm extensn": 2,
        "3 Abnorm flexion": 3,
        "4 Flex-withdraws": 4,
        "5 Localizes Pain": 5,
        "6 Obeys Commands": 6,
        "Abnormal Flexion": 3,
        "Abnormal extension": 2,
        "Flex-withdraws": 4,
        "Localizes Pain": 5,
        "No response": 1,
        "Obeys Commands": 6,
    },
    "gcs_verbal": {
        "1 No Response": 1,
        "1.0 ET/Trach": 1,
        "2 Incomp sounds": 2,
        "3 Inapprop words": 3,
        "4 Confused": 4,
        "5 Oriented": 5,
        "Confused": 4,
        "Inappropriate Words": 3,
        "Incomprehensible sounds": 2,
        "No Response": 1,
        "No Response-ETT": 1,
        "Oriented": 5,
    },
}


def build_standard_dictionary(spark: SparkSession) -> DataFrame:
    """Build the standard item dictionary with the `chart_items` schema."""
    items_df = create_literal_df(
        spark, STANDARD_ITEMS, "itemid bigint, variable string, label string"
    )
    return items_df.withColumn("choices", standard_choices(items_df["variable"]))


def standard_choices(variable: Column) -> Column:
    """Return the standard labels and scores for a GCS component, or null for any other variable."""
    return coalesce(
        *(
            when(variable == component, choices_literal(scores))
            for component, scores in STANDARD_CHOICES.items()
        )
    )
