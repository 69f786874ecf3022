"""Screening protocol: clinical and numerical constants shared by all jobs."""

# Finding labels. The contrast labels are the diseases that most often co-occur with pneumonia.
LABEL_SEPARATOR = "|"
TARGET_LABEL = "Pneumonia"
HEALTHY_LABEL = "No Finding"
CONTRAST_LABELS = ("Atelectasis", "Consolidation", "Edema", "Effusion", "Infiltration")

# Ages in years. Exploratory jobs filter to ADULT_AGE <= age < IMPLAUSIBLE_AGE_THRESHOLD.
# Training keeps every image but sets ages above MAX_TRUSTED_AGE to null.
ADULT_AGE = 18
IMPLAUSIBLE_AGE_THRESHOLD = 120
MAX_TRUSTED_AGE = 100

# Grey levels strictly between these bounds are tissue; the rest is background or saturation.
TISSUE_INTENSITY_RANGE = (20, 250)

# Model input: a square image with three identical channels, scaled by the 8-bit maximum.
INPUT_SIZE = 224
INPUT_CHANNELS = 3
MAX_PIXEL_VALUE = 255

# Training and validation splits: holdout fraction, negatives per positive and batch sizes.
VALIDATION_FRACTION = 0.2
TRAINING_NEGATIVE_RATIO = 1
VALIDATION_NEGATIVE_RATIO = 4
TRAINING_BATCH_SIZE = 32
VALIDATION_BATCH_SIZE = 256

# Each augmentation parameter is sampled uniformly from its range. Angles are in degrees and shifts
# are fractions of the image's side length.
AUGMENTATION_RANGES = {
    "rotation": (-20.0, 20.0),
    "shear": (-0.1, 0.1),
    "shift_y": (-0.1, 0.1),
    "shift_x": (-0.1, 0.1),
    "zoom_y": (0.9, 1.1),
    "zoom_x": (0.9, 1.1),
}
FLIP_PROBABILITY = 0.5

# Classifier head architecture and training hyperparameters.
HIDDEN_UNITS = (1024, 512, 256)
DROPOUT = 0.5
LEARNING_RATE = 1e-4
MAX_EPOCHS = 10
EARLY_STOPPING_PATIENCE = 7

# Decision thresholds for validation and screening. Only scores strictly above are positive.
VALIDATION_THRESHOLD = 0.35
SCREENING_THRESHOLD = 0.32

# Scores are clipped to [epsilon, 1 - epsilon] before taking a logarithm.
SCORE_EPSILON = 1e-7

# DICOM tag values that the model is intended for.
ELIGIBILITY_RULES = {
    "modality": ("DX",),
    "body_part": ("CHEST",),
    "patient_position": ("PA", "AP"),
}

DEFAULT_SEED = 0
