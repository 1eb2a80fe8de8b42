"""Stored model validation in DuckDB SQL."""

VALIDATE_STORED_MODELS = """
with widths as (
    select model_id,
        max(shape[1]::bigint) filter (tensor_name = 'gru_1/recurrent') as a,
        max(shape[1]::bigint) filter (tensor_name = 'gru_2/recurrent') as b,
        max(shape[1]::bigint) filter (tensor_name = 'dense_1/bias') as c,
        max(shape[1]::bigint) filter (tensor_name = 'dense_2/bias') as d
    from model_tensors group by model_id),
wanted as (
    select model_id, least(a, b, c, d) as narrowest, unnest(map_entries(map {
        'gru_1/kernel': [3, 3 * a], 'gru_1/recurrent': [a, 3 * a], 'gru_1/bias': [2, 3 * a],
        'gru_2/kernel': [a, 3 * b], 'gru_2/recurrent': [b, 3 * b], 'gru_2/bias': [2, 3 * b],
        'dense_1/kernel': [b, c], 'dense_1/bias': [c], 'dense_2/kernel': [c, d], 'dense_2/bias': [d],
        'output/kernel': [d, 1], 'output/bias': [1]})) as tensor
    from widths)
select wanted.model_id,
    case when count(tensor_name) < 12 then 'missing_tensor'
         when count(*) filter (shape = tensor.value and list_count(shape) = len(shape) and narrowest > 0) < 12
         then 'bad_shape'
         when count(*) filter (len(weights) = list_product(shape)) < 12 then 'bad_length'
         when bool_or(len([weight for weight in weights if isfinite(weight)]) < len(weights)) then 'bad_value'
         else 'loadable' end as verdict,
    if(verdict = 'loadable', sum(len(weights)), null)::bigint as parameter_count
from wanted left join model_tensors given on given.model_id = wanted.model_id and tensor_name = tensor.key
group by wanted.model_id"""
