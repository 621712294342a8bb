"""Party classification: labels, Naive Bayes, linear SVMs and metrics.

Multinomial Naive Bayes is fitted and applied in closed form on the long
TF-IDF table, with the rules of Spark ML's ``NaiveBayes`` (smoothing
``lam``):

* ``prior_c = ln((n_c + lam) / (n + C lam))``
* ``theta_ct = ln((S_ct + lam) / (T_c + V lam))`` with ``S_ct`` the summed
  weight of term ``t`` in class ``c``, ``T_c = sum_t S_ct``, ``V`` terms
* ``score_c(x) = prior_c + sum_t x_t theta_ct``; ties go to the lower label.

With ``lam = 1`` the sum splits into ``sum_t x_t ln(S_ct + 1)`` -- non-zero
only where ``S_ct > 0`` -- minus ``(sum_t x_t) ln(T_c + V)``, so scoring
joins the documents to the sparse class-term sums (classes times vocabulary
at most) and never materialises a class-by-term grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def naive_bayes_scores(train: DataFrame, test: DataFrame, train_docs: DataFrame,
                       test_docs: DataFrame, classes: DataFrame, vocab: DataFrame,
                       key: str = "speech_id", label_col: str = "label",
                       term_col: str = "term_id", lam: float = 1.0) -> DataFrame:
    """Predictions ``(key, label, prediction)`` for every test document.

    ``train``/``test`` are long weights ``(key, label, term, weight)``;
    ``train_docs``/``test_docs`` list every document ``(key, label)``, so a
    document without vocabulary terms still gets a prior-only prediction.
    ``classes`` holds one row per class label ``0 .. C-1`` and ``vocab`` the
    vocabulary; their sizes enter as scalar subqueries, so the whole fit and
    scoring is one lazy plan.
    """
    n_classes = classes.select(F.count(F.lit(1))).scalar()
    n_train = train_docs.select(F.count(F.lit(1))).scalar()
    vocab_size = vocab.select(F.count(F.lit(1))).scalar()
    class_n = train_docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_c"))
    s_ct = (train.groupBy(label_col, term_col)
            .agg(F.sum("weight").alias("s_ct")))
    t_c = s_ct.groupBy(label_col).agg(F.sum("s_ct").alias("t_c"))
    cls = (classes.select(F.col(label_col).cast("double").alias(label_col))
           .join(class_n, label_col, "left").join(t_c, label_col, "left")
           .select(F.col(label_col).alias("_class"),
                   (F.log(F.coalesce(F.col("n_c"), F.lit(0)) + lam)
                    - F.log(n_train + n_classes * lam)).alias("prior"),
                   F.log(F.coalesce(F.col("t_c"), F.lit(0.0)) + vocab_size * lam)
                   .alias("log_norm")))
    x_total = test.groupBy(key).agg(F.sum("weight").alias("x_total"))
    matched = (test.select(key, term_col, "weight")
               .join(s_ct.withColumnRenamed(label_col, "_class"), term_col)
               .groupBy(key, "_class")
               .agg(F.sum(F.col("weight") * (F.log(F.col("s_ct") + lam) - F.log(F.lit(lam)))).alias("x_log_s")))
    grid = (test_docs.select(
        key, label_col,
        F.explode(F.sequence(F.lit(0), (n_classes - 1).cast("int"))).alias("_ci"))
        .withColumn("_class", F.col("_ci").cast("double")).drop("_ci"))
    scored = (grid.join(cls, "_class")
              .join(x_total, key, "left")
              .join(matched, [key, "_class"], "left")
              .withColumn("score", F.col("prior")
                          + F.coalesce(F.col("x_log_s"), F.lit(0.0))
                          + F.coalesce(F.col("x_total"), F.lit(0.0)) * (F.log(F.lit(lam)) - F.col("log_norm"))))
    best = (scored.groupBy(key, label_col)
            .agg(F.max(F.struct(F.col("score"), (-F.col("_class")).alias("neg")))
                 .alias("_best")))
    return best.select(key, label_col, (-F.col("_best.neg")).alias("prediction"))


def classification_metrics(predictions: DataFrame, label_col: str = "label",
                           prediction_col: str = "prediction") -> DataFrame:
    """One row: ``test_rows``, ``accuracy`` and F1 weighted by true-class
    share (a class never predicted, or with P + R = 0, scores 0).  Works
    on the confusion counts, at most classes squared rows."""
    conf = predictions.groupBy(label_col, prediction_col).agg(F.count(F.lit(1)).alias("n"))
    actual = conf.groupBy(label_col).agg(F.sum("n").alias("actual"),
                                         F.sum(F.when(F.col(label_col) == F.col(prediction_col),
                                                      F.col("n")).otherwise(0)).alias("tp"))
    predicted = (conf.groupBy(prediction_col).agg(F.sum("n").alias("predicted"))
                 .withColumnRenamed(prediction_col, label_col))
    per = (actual.join(predicted, label_col, "left")
           .withColumn("predicted", F.coalesce(F.col("predicted"), F.lit(0)))
           .withColumn("f1", F.when((F.col("predicted") == 0) | (F.col("tp") == 0), F.lit(0.0))
                       .otherwise(2.0 * F.col("tp") / (F.col("actual") + F.col("predicted")))))
    return per.agg(
        F.sum("actual").cast("bigint").alias("test_rows"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("actual")) / F.sum("actual")).alias("weighted_f1"))


def linear_svm_ovr(train: DataFrame, test: DataFrame, n_classes: int,
                   features_col: str = "features", label_col: str = "label",
                   max_iter: int = 10, reg: float = 0.1, key: str = "speech_id") -> DataFrame:
    """One-vs-rest linear SVMs (hinge loss, L2, intercept, standardised
    features); each class's model is fitted in parallel.  Returns
    ``(key, label, prediction)`` for the test rows."""
    from pyspark.ml.classification import LinearSVC, OneVsRest

    svc = LinearSVC(maxIter=max_iter, regParam=reg, featuresCol=features_col,
                    labelCol=label_col)
    ovr = OneVsRest(classifier=svc, featuresCol=features_col, labelCol=label_col,
                    parallelism=max(1, n_classes))
    model = ovr.fit(train)
    return model.transform(test).select(key, label_col, "prediction")
