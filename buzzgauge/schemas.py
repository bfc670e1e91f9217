"""Schemas for topic messages."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(StringType())
_LONG = LongType()
_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Post schema. Field names and types match what the producers write.
_COVER_SIZES = {
    "covers": _STRING_ARRAY,
    "coversLarger": _STRING_ARRAY,
    "coversMedium": _STRING_ARRAY,
}
AUTHOR = _struct(
    **_COVER_SIZES,
    nickName=_STRING,
    secUid=_STRING,
    signature=_STRING,
    uniqueId=_STRING,
    userId=_STRING
)
CHALLENGE = _struct(
    challengeId=_STRING,
    challengeName=_STRING,
    **_COVER_SIZES,
    isCommerce=_BOOLEAN,
    text=_STRING
)
VIDEO = _struct(
    url=_STRING_ARRAY,
    videoMeta=_struct(Duration=_LONG, height=_LONG, ratio=_LONG, width=_LONG),
)
ITEM = _struct(
    authorId=_STRING,
    commentCount=_LONG,
    covers=_STRING_ARRAY,
    coversDynamic=_STRING_ARRAY,
    coversOrigin=_STRING_ARRAY,
    createTime=_STRING,
    diggCount=_LONG,
    id=_STRING,
    isActivityItem=_BOOLEAN,
    musicId=_STRING,
    shareCount=_LONG,
    text=_STRING,
    video=VIDEO,
)
MUSIC = _struct(
    authorName=_STRING,
    **_COVER_SIZES,
    musicId=_STRING,
    musicName=_STRING,
    original=_STRING,
    playUrl=_STRING_ARRAY
)
POST = _struct(
    authorInfos=AUTHOR,
    challengeInfoList=ArrayType(CHALLENGE),
    itemInfos=ITEM,
    musicInfos=MUSIC,
    time_stamp=_DOUBLE,
)

# Payload schemas for keyed messages. The key is the word, and timestamps are ISO 8601 strings.
COUNT_BODY = _struct(
    window=_struct(start=_STRING, end=_STRING), ids=_STRING_ARRAY, TotalMentions=_LONG
)
STATS_BODY = _struct(latest_endtime=_STRING, avg_mentions=_DOUBLE, std_mentions=_DOUBLE)

# Message envelope shared by all topic backends. Partition and offset together identify a message.
MESSAGE = "msg_partition int, msg_offset bigint, msg_time timestamp, msg_key binary, value binary"


def prune_schema(
    schema: StructType | ArrayType, paths: Sequence[str]
) -> StructType | ArrayType:
    """Return `schema` with only the fields at the dotted `paths`. Paths descend into array element types."""
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    fields = {
        name: (
            schema[name].dataType
            if "" in subpaths
            else prune_schema(schema[name].dataType, subpaths)
        )
        for name, subpaths in subpaths_by_field.items()
    }
    return _struct(**fields)


def has_field(schema: DataType, path: str) -> bool:
    """Return whether `schema` has a field at the dotted `path`."""
    if isinstance(schema, ArrayType):
        return has_field(schema.elementType, path)
    name, _, subpath = path.partition(".")
    return (
        isinstance(schema, StructType)
        and name in schema.names
        and (not subpath or has_field(schema[name].dataType, subpath))
    )
