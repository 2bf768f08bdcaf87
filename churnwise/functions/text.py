"""Text normalisation that Spark has no built-in for (Unicode NFKC), as an Arrow-batched pandas UDF."""

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"\s+")


def reason_form_text(text):
    """NFKC, full lower case, white-space runs to one space, then trim spaces and full stops."""
    if text is None:
        return None
    return _SPACE.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip(" .")


@F.pandas_udf(T.StringType())
def reason_form(s: pd.Series) -> pd.Series:
    """Vectorised `reason_form_text` over a batch of reasons."""
    return s.map(reason_form_text)
