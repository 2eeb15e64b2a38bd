-- The recorded scores, with NaN and infinities as null.
SELECT * EXCLUDE (mae, mse, rmse, r2, class_accuracy, class_macro_f1),
       if(isfinite(COLUMNS('^(mae|r?mse|r2|class_.*)$')), COLUMNS('^(mae|r?mse|r2|class_.*)$'), NULL)
FROM model_scores
